"""Warehouse tables, views and exports for downstream consumers."""

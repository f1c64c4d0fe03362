"""Ingestion of the sales feed, uploaded files and the pick log."""

"""Monitoring for outlet trends, outlet anomalies and payment incidents."""

"""Data profiling and data quality audits."""

"""Readers and writers for tables, files, uploads, reports and the shared workspace."""

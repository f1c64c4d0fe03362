"""Row-level listings and aggregate reports built from the order tables."""

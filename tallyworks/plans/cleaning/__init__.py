"""Data cleaning jobs for manually entered forms and customer metrics."""

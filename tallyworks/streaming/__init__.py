"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each module has a ``start_...`` function that takes a streaming DataFrame and the folder for its
output and checkpoint, and a ``read_...`` function that returns the current result. A job restarted
on the same folder resumes from its checkpoint. Late data is never dropped, so there are no
watermarks; unbounded state is kept in Parquet tables instead of the state store.
"""

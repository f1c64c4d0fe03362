"""Data validation errors raised by jobs."""


class CheckFailed(RuntimeError):
    """Raised to fail a run when a job's input or output violates a validation rule."""

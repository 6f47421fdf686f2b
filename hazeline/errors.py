"""Exceptions that abort a job."""


class DataError(ValueError):
    """Raised when input data violates a constraint and the job cannot recover."""

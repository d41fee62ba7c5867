"""Exceptions that a scheduler should treat as job failures."""


class JobError(Exception):
    """Base exception for job failures."""


class NoBatchError(JobError):
    """Raised when no batch is available to read."""


class IngestError(JobError):
    """Raised when an ingestion job received or expected input but ingested no data."""


class RowCountError(JobError):
    """Raised when output row counts do not match input row counts."""


class ConvergenceError(JobError):
    """Raised when an iterative computation fails to converge."""

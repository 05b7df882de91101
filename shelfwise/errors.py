"""User-facing exceptions with actionable error messages."""


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or contains no usable data."""


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""

"""Exceptions that fail a job. Audit findings are returned as results and never raised."""


class SourceError(RuntimeError):
    """The source is missing a required table or column."""


class IntegrityError(RuntimeError):
    """An output failed validation and was not published."""


class StorageError(RuntimeError):
    """An output cannot be located, read or published."""

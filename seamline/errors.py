"""Exceptions raised when a job's input fails validation."""


class SchemaError(ValueError):
    """A column is missing, has the wrong type or would be duplicated."""


class IntegrityError(RuntimeError):
    """Rows violate a constraint that the caller chose to enforce."""

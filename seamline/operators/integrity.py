"""Data integrity checks that fail the job on invalid rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from seamline.errors import IntegrityError

MAX_ERROR_EXAMPLES = 5


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a step that must account for its rejects."""

    accepted: DataFrame
    rejected: DataFrame


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a few example rows if ``violations`` is not empty.

    The check runs eagerly. An assertion inside a lazy plan would be optimized away by ``count()`` or
    bypassed by a later filter.
    """
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        formatted_examples = "".join(f"\n  {row.asDict()}" for row in examples)
        raise IntegrityError(f"{message}, for example:{formatted_examples}")

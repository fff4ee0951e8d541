"""Expressions for selecting, matching and mapping category labels, without assigning a default label to nulls."""

import string
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, Constant, as_column, literals


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the result of the first true condition. Defaults to null unless ``otherwise`` is chained."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def if_else(condition: Column, if_true: Any, if_false: Any) -> Column:
    """Build an if/else expression that returns null for a null condition, unlike ``when().otherwise()``."""
    return F.when(condition, if_true).when(~condition, if_false)


def recode(label: ColumnOrName, mapping: Mapping[Constant, Constant]) -> Column:
    """Map labels by exact match. Unmapped labels become null."""
    map_args = literals(item for pair in mapping.items() for item in pair)
    return F.try_element_at(F.expr(f"map({map_args})"), as_column(label))


def classify(text: ColumnOrName, labels_by_pattern: Mapping[str, str]) -> Column:
    """Return the label of the first regex that matches the text, or null if none match."""
    text = as_column(text)
    return case_when(
        (text.rlike(pattern), label) for pattern, label in labels_by_pattern.items()
    )


def is_one_of(label: ColumnOrName, allowed: Iterable[Constant]) -> Column:
    """Test membership, returning false for null so that a negated filter keeps null rows."""
    return F.nvl(as_column(label).isin(list(allowed)), F.lit(False))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Test for a regex match, returning false for null so that a negated filter keeps null rows."""
    return F.nvl(as_column(text).rlike(pattern), F.lit(False))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, which preserves string length and is locale-independent."""
    return F.translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)

"""Column expressions for string matching, padding and hashing."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code. Most rules compare codes in this form."""
    return F.upper(F.trim(text))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that a negated filter keeps those rows."""
    return F.coalesce(condition, F.lit(False))


def matches_any_pattern(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any pattern, where ``*`` is a wildcard for zero or more characters."""
    patterns = list(patterns)
    exact_values = [pattern for pattern in patterns if "*" not in pattern]
    wildcard_conditions = [
        _matches_wildcard(text, pattern) for pattern in patterns if "*" in pattern
    ]
    return any_of([text.isin(exact_values), *wildcard_conditions])


def _matches_wildcard(text: Column, pattern: str) -> Column:
    match pattern.split("*"):
        case [prefix, infix, ""]:
            # Fast path for the most common pattern shape, which LIKE would evaluate as a regex.
            return text.startswith(prefix) & F.substr(
                text, F.lit(len(prefix) + 1)
            ).contains(infix)
        case segments:
            escapes = str.maketrans({"_": r"\_", "%": r"\%", "\\": r"\\"})
            return text.like(
                "%".join(segment.translate(escapes) for segment in segments)
            )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a number to at least ``width`` digits. A plain ``lpad`` would truncate longer values."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the exact column values, including nulls."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))

"""Text normalization and predicates.

Cleaning and auditing differ on purpose: cleaning strips only spaces, so tabs in an id are
preserved, while the audit reports any value containing only ASCII whitespace as blank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, trim, upper, when


def trim_or_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def lower_or_null(text: Column) -> Column:
    """Trim and lowercase; empty text becomes null."""
    return lower(trim_or_null(text))


def upper_or_null(text: Column) -> Column:
    """Trim and uppercase; empty text becomes null."""
    return upper(trim_or_null(text))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only ASCII whitespace. Null input returns null."""
    # All whitespace sorts before "!", so the comparison short-circuits the regex for most values.
    return (text < "!") & is_full_match(text, r"\s*")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this allows no extra final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_state_code(text: Column) -> Column:
    """Check whether text is exactly two ASCII letters of either case. Null input returns null."""
    return is_full_match(text, "[A-Za-z]{2}")


def bucket_category(category: Column, allowed: Sequence[str]) -> Column:
    """Keep the allowed categories, mapping null to ``unknown`` and the rest to ``other``."""
    return (
        when(category.isNull(), "unknown")
        .when(category.isin(*allowed), category)
        .otherwise("other")
    )


def concat_matching_names(**conditions: Column) -> Column:
    """Return the comma-separated names of the conditions that are true, in argument order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )

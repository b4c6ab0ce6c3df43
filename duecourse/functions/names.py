"""Helpers for referencing columns whose names are only known at runtime."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"

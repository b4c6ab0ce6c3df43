"""Uniqueness and referential integrity checks for keys that the storage layer does not enforce.

Values are compared exactly as stored. Every check counts rows per key, so a hot key shuffles only
one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, isnull

from duecourse.errors import IntegrityError
from duecourse.operators.reshape import union_with_label
from duecourse.operators.screens import KeyFilter, fingerprint
from duecourse.operators.skew import fits_broadcast
from duecourse.sources.workspace import materialize, scratch_scope

Tables = Mapping[str, DataFrame]


def key_sizes(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the ``row_count`` of each key, treating nulls as equal."""
    return rows.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return key_sizes(rows, keys).where(col("row_count") > 1)


def build_duplicate_filter(
    stored_df: DataFrame, keys: Sequence[Column | str]
) -> KeyFilter:
    """Build a Bloom filter that matches every duplicate key, shuffling only short hashes."""
    if fits_broadcast(stored_df):
        return KeyFilter()
    return KeyFilter.of(
        materialize(find_duplicate_keys(stored_df, [fingerprint(keys)]))
    )


def find_orphan_values(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return child values that are null or missing from the parent, with their ``row_count``."""
    # Avoid an anti join: the optimizer may push it below the count and shuffle every hot key row.
    combined_df = union_with_label(
        "in_child", {True: child.select(column), False: parent.select(column)}
    )
    return (
        combined_df.groupBy(column)
        .agg(
            count_if("in_child").alias("row_count"),
            bool_and("in_child").alias("absent"),
        )
        .where((col("row_count") > 0) & (col("absent") | isnull(column)))
        .drop("absent")
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored table if its keys are unique, or raise IntegrityError with an example."""
    with scratch_scope():
        duplicate = find_duplicate_keys(
            build_duplicate_filter(rows, keys).passed(rows, keys), keys
        ).first()
    if duplicate is not None:
        raise IntegrityError(
            f"({', '.join(keys)}) is not unique, for example {duplicate.asDict()}"
        )
    return rows

"""Equi-joins that keep partitions balanced when join keys are skewed.

A side within the session's broadcast threshold is broadcast, which avoids skew. Above that
threshold, hot keys are salted. Adaptive query execution (AQE) is not sufficient: it does not split
a skewed join whose other side comes directly from an aggregation, as deduplicated tables do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from duecourse.concurrency import run_in_parallel
from duecourse.operators.screens import KeyFilter, fingerprint
from duecourse.operators.skew import HotKeys, find_hot_keys, fits_broadcast
from duecourse.sources.workspace import materialize

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on shared column names, optionally null-safe."""
    if not nulls_match:
        return left_df.join(right_df, list(join_keys), how)
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with one or a few rows per key.

    Hot key detection takes an extra pass over the fact table, so it is materialized first. To
    avoid that, pass a stored table with a similar key distribution as ``census``. It affects
    only partition balance, never the join result.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"A lookup is one of {', '.join(_LOOKUP_JOIN_TYPES)}, not {how!r}"
        )
    if fits_broadcast(dim_df):
        return join_on(fact_df, broadcast(dim_df), join_keys, how, nulls_match)
    if census is None:
        census = fact_df = materialize(fact_df)
    hot_keys = find_hot_keys(census, _coerce_join_keys(fact_df, dim_df, join_keys))
    if not hot_keys:
        return join_on(fact_df, dim_df, join_keys, how, nulls_match)
    fact_df, dim_df = _salt_hot_keys(fact_df, dim_df, hot_keys, "_salt")
    return join_on(fact_df, dim_df, [*join_keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two stored tables, either or both of which may have hot keys."""
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), list(join_keys))
    coerced_keys = _coerce_join_keys(left_df, right_df, join_keys)
    left_hot_keys = find_hot_keys(left_df, coerced_keys)
    right_hot_keys = find_hot_keys(right_df, coerced_keys)
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_salt")
        left_df, right_df = _salt_hot_keys(
            left_df, right_df, left_hot_keys, salt_cols[-1]
        )
    if right_hot_keys:
        salt_cols.append("_right_salt")
        right_df, left_df = _salt_hot_keys(
            right_df, left_df, right_hot_keys, salt_cols[-1]
        )
    return left_df.join(right_df, [*join_keys, *salt_cols]).drop(*salt_cols)


def filter_by_keys(stored_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi join a stored table to ``wanted``, a table of distinct keys.

    If ``wanted`` is small enough to broadcast, the stored table is scanned without a shuffle.
    Otherwise only the rows that pass a Bloom filter of its keys are shuffled.
    """
    wanted = with_known_size(wanted)
    candidates_df = (
        stored_df if fits_broadcast(wanted) else prefilter_by_keys(stored_df, wanted)
    )
    matched_df = join_dimension(
        candidates_df,
        wanted,
        wanted.columns,
        "left_semi",
        nulls_match=True,
        census=stored_df,
    )
    return matched_df.select(*stored_df.columns)


def prefilter_by_keys(stored_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of a stored table whose keys are in ``wanted``, allowing false positives.

    Neither table is shuffled, which makes this the cheaper choice before an exact join.
    ``wanted`` may contain duplicates and is read twice.
    """
    if fits_broadcast(stored_df):
        return stored_df
    coerced_keys = _coerce_join_keys(stored_df, wanted, wanted.columns)
    return KeyFilter.of(wanted.select(fingerprint(coerced_keys))).passed(
        stored_df, coerced_keys
    )


def add_membership_flags(
    rows: DataFrame, key_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean column per named table of distinct keys, true if it contains the row's key.

    Tables of invalid keys are usually small enough to broadcast, so ``rows`` is rarely shuffled.
    """
    flagged_df = rows
    sized_dfs = run_in_parallel(rows.sparkSession, with_known_size, key_tables.values())
    for flag_col, keys_df in zip(key_tables, sized_dfs):
        lookup_df = keys_df.withColumn(flag_col, lit(True))
        flagged_df = join_dimension(
            flagged_df,
            lookup_df,
            keys_df.columns,
            "left",
            nulls_match=True,
            census=rows,
        )
    return flagged_df.fillna(False, list(key_tables))


def with_known_size(rows: DataFrame) -> DataFrame:
    """Materialize a result that is likely much smaller than the planner's size estimate.

    The planner assumes that filters and aggregations remove no rows. Writing the result exposes
    its actual size, so a lookup join can broadcast it if it is small enough.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def _coerce_join_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types of both sides so that equal values hash equally."""
    common_schema = left_df.select(*join_keys).union(right_df.select(*join_keys)).schema
    return [
        col(key).cast(field.dataType) for key, field in zip(join_keys, common_schema)
    ]


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys on the skewed side and replicate the other side's matching rows per salt.

    The salt is derived from the partition id. Unlike a row hash, this also spreads identical
    rows; unlike a random number, it is stable across task retries.
    """
    row_salt = spark_partition_id() % hot_keys.pieces
    all_salts = sequence(lit(0), hot_keys.pieces - 1)
    return skewed_df.withColumn(salt_col, row_salt), other_df.withColumn(
        salt_col, explode(all_salts)
    )

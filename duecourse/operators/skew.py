"""Data skew utilities: hot key detection and distributed row replication."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from duecourse.session import get_min_hot_key_rows, get_shuffle_partitions
from duecourse.sources.workspace import materialize

#: Sketches are merged in two stages so that no task receives one from every input partition.
MERGE_BUCKETS = 256
# Frequent-items sketch size limits. With m counters the error is at most 3.5 / m of the input size.
_MIN_COUNTERS, _MAX_COUNTERS = 1_000, 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, identified by hash. Falsy if there are none.

    A hash collision is harmless: it only causes a non-skewed key to be treated as hot.
    """

    fingerprint: Column
    by_pieces: Mapping[int, Sequence[int]]
    """Hot key hashes, grouped by the number of tasks each key needs."""

    def __bool__(self) -> bool:
        return bool(self.by_pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self.fingerprint.isin(
            [key_hash for hashes in self.by_pieces.values() for key_hash in hashes]
        )

    @property
    def pieces(self) -> Column:
        """The number of tasks to split each row's key across."""
        split_counts = [
            when(self.fingerprint.isin(hashes), n)
            for n, hashes in self.by_pieces.items()
        ]
        return coalesce(*split_counts, lit(1))


def find_hot_keys(
    df: DataFrame, keys: Sequence[Column | str], min_rows: int | None = None
) -> HotKeys:
    """Find keys whose row count exceeds both ``min_rows`` and the average shuffle partition size.

    This guarantees fewer hot keys than shuffle partitions. Null is treated as a regular key, and
    with no key columns the whole table counts as one key. A table small enough to broadcast fits
    in any task, so it is not scanned.

    This triggers one scan of the key columns, so ``df`` should be cheap to read. Only sketches are
    shuffled. Their error can misclassify a key near the threshold but never affects query results.
    """
    fingerprint = xxhash64(*keys) if keys else lit(0)
    if fits_broadcast(df):
        return HotKeys(fingerprint, {})
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_counters = min(max(16 * num_partitions, _MIN_COUNTERS), _MAX_COUNTERS)
    hashes_df = df.select(fingerprint.alias("value"))
    hashes_by_splits = defaultdict(list)
    for total_rows, key_hash, count in frequent_values(
        hashes_df, num_counters, num_partitions
    ).collect():
        threshold = max(
            min_rows or get_min_hot_key_rows(df.sparkSession),
            total_rows // num_partitions,
        )
        if count > threshold:
            # Target at most half the threshold per split. Powers of two keep the CASE branches few.
            hashes_by_splits[
                min(2 ** math.ceil(math.log2(2 * count / threshold)), num_partitions)
            ].append(key_hash)
    return HotKeys(fingerprint, hashes_by_splits)


def frequent_values(
    df: DataFrame, num_counters: int, top_k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate each group's ``top_k`` non-null entries in ``value`` with a frequent-items sketch.

    Returns the group columns, the exact ``value_count``, a ``key_value`` and its ``count_estimate``.
    """
    bucketed_df = df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
    sketches_df = bucketed_df.groupBy(*group_cols, "lane").agg(
        F.count("value").alias("value_count"),
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    )
    # Without a grouping key, an empty task would have to emit an empty merge, which Spark cannot do.
    merged_df = sketches_df.groupBy(*group_cols or [lit("all")]).agg(
        F.sum("value_count").alias("value_count"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_values = inline(
        expr(f"approx_top_k_estimate(sketch, {min(top_k, num_counters)})")
    )
    return merged_df.select(
        *group_cols, "value_count", top_values.alias("key_value", "count_estimate")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large repeat counts are split into chunks that are exploded in separate tasks. The partition
    count is derived from the output size, which adaptive query execution cannot predict.
    """
    df = materialize(df.where(col(count_col) > 0))
    chunk_size = get_min_hot_key_rows(df.sparkSession)
    total_rows = df.agg(F.sum(count_col)).first()[0] or 0
    num_partitions = min(
        1 + total_rows // chunk_size, get_shuffle_partitions(df.sparkSession)
    )
    chunks_df = df.withColumn(
        "_start", explode(sequence(lit(1), count_col, lit(chunk_size)))
    )
    copy_indices = sequence(
        "_start", least(col("_start") + (chunk_size - 1), col(count_col))
    )
    return (
        chunks_df.repartition(num_partitions, *chunks_df.columns)
        .withColumn("_copy", explode(copy_indices))
        .drop(count_col, "_start", "_copy")
    )

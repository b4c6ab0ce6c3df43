"""Single-pass approximate statistics for tables that are too expensive to profile exactly.

Only fixed-size sketches are shuffled, never input rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from duecourse.functions.amounts import null_to_zero
from duecourse.functions.names import named
from duecourse.operators.profiling import numeric_columns
from duecourse.operators.reshape import explode_records, empty_frame
from duecourse.operators.skew import MERGE_BUCKETS, frequent_values

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_REGISTER_BITS = 14


def quantile_estimates(
    df: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return a quantile ``estimate`` and exact ``value_count`` per numeric column and ``percent``.

    The rank error is at most ``rank_error`` times the number of values. NaN sorts highest.
    """
    columns = numeric_columns(df)
    if not columns:
        schema = "column_name string, percent int, value_count bigint, estimate double"
        return empty_frame(df.sparkSession, schema)
    # A KLL sketch of size k has a rank error of about 1 / k, so the bound is ten standard deviations.
    sketch_size = math.ceil(10 / rank_error)

    def build_sketch(value: Column) -> Column:
        # The sketch ignores NaN, so map it to infinity here and restore it below.
        value = value.cast("double")
        kll_sketch = kll_sketch_agg_double(nanvl(value, lit(math.inf)), sketch_size)
        return struct(kll_sketch.alias("ranks"), count_if(isnan(value)).alias("nans"))

    def merge_sketches(partial: Column) -> Column:
        kll_sketch = kll_merge_agg_double(partial["ranks"], sketch_size)
        return struct(kll_sketch.alias("ranks"), F.sum(partial["nans"]).alias("nans"))

    def estimate_percentile(percentile: int) -> dict[str, object]:
        count = col("value_count")
        fraction = percentile / 100
        quantile = kll_sketch_get_quantile_double("sketch.ranks", lit(fraction))
        is_nan_quantile = col("sketch.nans") > (1 - fraction) * count
        value = when(is_nan_quantile, math.nan).when(count > 0, quantile)
        return {"percent": percentile, "value_count": count, "estimate": value}

    sketches_df = _sketch_columns(df, columns, build_sketch, merge_sketches)
    return sketches_df.select(
        "column_name", explode_records(map(estimate_percentile, percentiles))
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's exact ``value_count`` and a ``distinct_estimate`` capped at that count."""

    def build_sketch(value: Column) -> Column:
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_agg(hashed, _DISTINCT_REGISTER_BITS)

    sketches_df = _sketch_columns(df, df.columns, build_sketch, hll_union_agg)
    distinct_estimate = least(hll_sketch_estimate("sketch"), "value_count").alias(
        "distinct_estimate"
    )
    return sketches_df.select("column_name", "value_count", distinct_estimate)


def find_heavy_hitters(df: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Find values that make up at least ``min_share`` of a string column's non-null values.

    Returns one row per ``column_name`` and ``key_value``, with the column's exact ``value_count``
    and a ``count_estimate`` accurate to within ``max_error * value_count``. Values less than
    ``max_error`` below ``min_share`` may appear as false positives.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the input size.
    num_counters = math.ceil(3.5 / (max_error / 2))
    threshold = min_share - max_error / 2
    top_k = math.ceil(1 / (min_share - max_error))
    unpivoted = explode_records(
        {"column_name": name, "value": named(name)} for name in df.columns
    )
    values_df = df.select(unpivoted).where(col("value").isNotNull())
    candidates_df = frequent_values(values_df, num_counters, top_k, ["column_name"])
    heavy_hitters_df = candidates_df.where(
        col("count_estimate") >= threshold * col("value_count")
    )
    return heavy_hitters_df.select(
        "column_name", "key_value", "value_count", "count_estimate"
    )


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_sketches: Callable[[Column], Column],
) -> DataFrame:
    """Compute the ``value_count`` and ``sketch`` per ``column_name`` using a two-stage merge."""
    partial_aggs = [
        struct(
            F.count(named(name)).alias("size"),
            build_sketch(named(name)).alias("sketch"),
        )
        for name in columns
    ]
    buckets_df = df.groupBy(spark_partition_id() % MERGE_BUCKETS).agg(
        *[agg.alias(f"_{index}") for index, agg in enumerate(partial_aggs)]
    )
    merged_records = (
        {
            "column_name": name,
            "value_count": null_to_zero(F.sum(f"_{index}.size")),
            "sketch": merge_sketches(col(f"_{index}.sketch")),
        }
        for index, name in enumerate(columns)
    )
    return buckets_df.select(explode_records(merged_records))

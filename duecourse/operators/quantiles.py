"""Scalable exact quantiles with linear interpolation.

Spark's ``percentile`` buffers every distinct value of a group in one task's memory. This module
first counts equal values map-side, which greatly reduces columns such as amounts and codes. A
cumulative sum of those counts then gives each value its rank range. High-cardinality groups, such
as an id column, are split into ranges and ranked across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, lit, posexplode, when

from duecourse.functions.names import named
from duecourse.operators.sequences import (
    running_sum,
    group_total,
    with_running_aggregates,
)
from duecourse.session import get_min_hot_key_rows

# Value-count rows are narrow, so a task can sort this many for the cost of one typical row.
_VALUES_PER_ROW = 20


def value_counts(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per column, including null. Columns must share a type.

    Returns the group columns, ``column_name``, ``value`` and ``weight`` from a single scan.
    """
    unpivot_expr = posexplode(array(*map(named, columns))).alias("_column", "value")
    column_names = array(*map(lit, columns))
    return (
        rows.select(*group_cols, unpivot_expr)
        .groupBy(*group_cols, "_column", "value")
        .agg(count("*").alias("weight"))
        .select(
            *group_cols,
            column_names[col("_column")].alias("column_name"),
            "value",
            "weight",
        )
    )


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    **probabilities: float,
) -> DataFrame:
    """Compute quantiles for columns of the same type, with one row per group and ``column_name``."""
    counts_df = value_counts(rows, columns, group_cols)
    return quantiles_of_counts(counts_df, [*group_cols, "column_name"], **probabilities)


def quantiles_of_counts(
    counts_df: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each group with non-null values.

    The quantile is at zero-based position ``probability * (n - 1)`` in the sorted values, with NaN
    sorting highest. Decimal values are interpolated in decimal arithmetic, without rounding.
    """
    ranked_df = rank_counts(counts_df, group_cols).where(col("value").isNotNull())
    return ranked_df.groupBy(*group_cols, "value_count").agg(
        *[
            quantile_of_ranked(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def rank_counts(
    counts_df: DataFrame, group_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Add each value's rank offset, its group's ``value_count`` and the group sums of ``totals``."""
    sum_exprs = {"value_count": when(col("value").isNotNull(), col("weight")), **totals}
    return with_running_aggregates(
        counts_df,
        group_cols,
        [col("value").asc_nulls_last()],
        {
            "_below": running_sum(col("weight")),
            **{name: group_total(sum_exprs[name]) for name in sum_exprs},
        },
        min_hot_rows=_VALUES_PER_ROW * get_min_hot_key_rows(counts_df.sparkSession),
    )


def quantile_of_ranked(probability: float | Decimal) -> Column:
    """Build a quantile aggregate over the output of :func:`rank_counts`.

    The grouping columns must include ``value_count``.
    """
    probability = Decimal(str(probability))
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}")
    scale = max(-probability.as_tuple().exponent, 0)
    position = (col("value_count") - 1) * lit(probability)
    upper_weight = (position % 1).cast(f"decimal({scale + 1},{scale})")
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def _value_at_rank(rank: Column) -> Column:
    offset = rank.cast("long") - col("_below")
    return F.max(when((offset >= 0) & (offset < col("weight")), col("value")))

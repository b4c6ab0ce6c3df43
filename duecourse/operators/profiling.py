"""Exact data profiling for tables whose schema is discovered at runtime."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    lit,
    octet_length,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from duecourse.functions.amounts import floor_at_zero, null_to_zero
from duecourse.functions.names import named
from duecourse.functions.text import is_blank
from duecourse.operators.quantiles import quantile_of_ranked, rank_counts, value_counts
from duecourse.operators.reshape import (
    explode_records,
    empty_frame,
    union_with_label,
    union_all,
)

STATISTICS = ("min_value", "max_value", "avg_value", "stddev_value", "median_value")

_TOTAL_TYPE = "decimal(28,2)"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    count_dfs = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", count_dfs)


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each rule as ``violations``, with its name in ``column_name``."""
    return df.select(
        explode_records(
            {"column_name": name, "violations": count_if(condition)}
            for name, condition in rules.items()
        )
    )


def column_counts(df: DataFrame, with_moments: bool = False) -> DataFrame:
    """Return one row per column with its position, data type, and row, null and blank counts.

    ``with_moments`` adds the min, max, mean and sample standard deviation of numeric columns. All
    metrics support partial aggregation, so the profile can also be maintained on a stream.
    """
    return df.select(
        explode_records(
            {
                "column_name": field.name,
                "position": position,
                "data_type": field.dataType.simpleString(),
                **_completeness(field),
                **(_moments(field) if with_moments else {}),
            }
            for position, field in enumerate(df.schema, start=1)
        )
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row and null counts, and exact ``control_total``.

    The total is the sum of an integer or decimal column, or the UTF-8 byte count of a string
    column, and is 0 if there are no values. It is null for other types.
    """

    def build_control_total(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, StringType):
            value = octet_length(value)
        elif not isinstance(field.dataType, IntegralType | DecimalType):
            return lit(None).cast(_TOTAL_TYPE)
        return null_to_zero(F.sum(value)).cast(_TOTAL_TYPE)

    return df.select(
        explode_records(
            {
                "column_name": field.name,
                "position": position,
                "data_type": field.dataType.simpleString(),
                "row_count": count("*"),
                "null_count": count_if(named(field.name).isNull()),
                "control_total": build_control_total(field),
            }
            for position, field in enumerate(df.schema, start=1)
        )
    )


def column_fingerprints(df: DataFrame) -> DataFrame:
    """Return exact per-column metrics for reconciling a table with a copy.

    These are the row and null counts, ``distinct_count`` and, for strings, total ``text_bytes``.
    """
    unpivot_expr = explode_records(
        {"position": position, "value": named(name).cast("string")}
        for position, name in enumerate(df.columns, start=1)
    )
    value_stats_df = (
        df.select(unpivot_expr)
        .groupBy("position")
        .agg(
            count_distinct("value").alias("values"),
            F.sum(octet_length("value")).alias("bytes"),
        )
    )
    return (
        column_counts(df)
        .join(value_stats_df, "position", "left")
        .select(
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            null_to_zero(col("values")).alias("distinct_count"),
            when(col("data_type") == "string", null_to_zero(col("bytes"))).alias(
                "text_bytes"
            ),
        )
    )


def numeric_value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the values of all numeric columns, as doubles, for :func:`summarize_distributions`."""
    numeric_cols = [name for name in numeric_columns(df) if name not in group_cols]
    if not numeric_cols:
        schema = df.select(*group_cols).schema.add("column_name", "string")
        return empty_frame(
            df.sparkSession, schema.add("value", "double").add("weight", "long")
        )
    doubles_df = df.select(
        *group_cols, *[named(name).cast("double").alias(name) for name in numeric_cols]
    )
    counts_df = value_counts(doubles_df, numeric_cols, group_cols)
    if group_cols:
        return counts_df
    # Add a zero-weight row per column so that an empty table's columns still appear in the profile.
    placeholders = explode_records(
        {"column_name": name, "weight": 0} for name in numeric_cols
    )
    return union_all(
        [counts_df, df.sparkSession.range(0, 1, 1, 1).select(placeholders)]
    )


def summarize_distributions(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``value_count``, ``null_count`` and exact ``STATISTICS`` per group of value counts.

    Statistics are null for a group with no values, and the standard deviation needs at least two.
    NaN sorts highest and propagates to the mean and standard deviation.
    """
    value = col("value")
    weight = col("weight")
    value_count = col("value_count")
    # Centering on the mean preserves precision; the second term corrects the mean's rounding error.
    deviation = value - col("value_sum") / value_count
    sum_of_squares = floor_at_zero(
        F.sum(weight * deviation**2) - F.sum(weight * deviation) ** 2 / value_count
    )
    return (
        rank_counts(counts_df, group_cols, value_sum=weight * value)
        .groupBy(*group_cols, "value_count")
        .agg(
            null_to_zero(F.sum(when(value.isNull(), weight))).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(weight * value) / value_count).alias("avg_value"),
            when(value_count > 1, sqrt(sum_of_squares / (value_count - 1))).alias(
                "stddev_value"
            ),
            quantile_of_ranked(0.5).alias("median_value"),
        )
        .select(
            *group_cols,
            null_to_zero(value_count).alias("value_count"),
            "null_count",
            *STATISTICS,
        )
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Returns one row per pair, with ``feature_a`` sorting before ``feature_b``, a ``pair_count`` and
    a ``correlation`` (null if undefined). Uses one scan, and each task shuffles one row per pair.
    """
    names = sorted(columns)
    index_pairs = list(combinations(range(len(names)), 2))
    index_a, index_b = (
        lit(list(indices))[col("pair")] for indices in zip(*index_pairs)
    )
    values_df = df.select(
        array(*[named(name).cast("double") for name in names]).alias("values")
    )
    # A null row affects no statistic, but ensures every pair appears even if the input is empty.
    null_row_df = df.sparkSession.range(1).select(
        lit(None).cast("array<double>").alias("values")
    )
    a = col("values")[index_a]
    b = col("values")[index_b]
    observations_df = (
        values_df.unionByName(null_row_df)
        .withColumn("pair", explode(sequence(lit(0), lit(len(index_pairs) - 1))))
        .select(
            "pair", when(b.isNotNull(), a).alias("a"), when(a.isNotNull(), b).alias("b")
        )
    )
    # Detect constant columns by min and max: merging partial variances can leave rounding error.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = when(
        both_vary, covar_pop("a", "b") / stddev_pop("a") / stddev_pop("b")
    )
    return (
        observations_df.groupBy("pair")
        .agg(count("a").alias("pair_count"), correlation.alias("correlation"))
        .select(
            lit(names)[index_a].alias("feature_a"),
            lit(names)[index_b].alias("feature_b"),
            "pair_count",
            "correlation",
        )
    )


def _completeness(field: StructField) -> dict[str, Column]:
    value = named(field.name)
    is_string = isinstance(field.dataType, StringType)
    return {
        "row_count": count("*"),
        "null_count": count("*") - count(value),
        "blank_count": (
            count_if(is_blank(value)) if is_string else lit(None).cast("long")
        ),
    }


def _moments(field: StructField) -> dict[str, Column]:
    agg_funcs = {
        "min_value": F.min,
        "max_value": F.max,
        "avg_value": avg,
        "stddev_value": stddev_samp,
    }
    if not isinstance(field.dataType, NumericType):
        return dict.fromkeys(agg_funcs, lit(None).cast("double"))
    return {
        name: agg_func(named(field.name).cast("double"))
        for name, agg_func in agg_funcs.items()
    }

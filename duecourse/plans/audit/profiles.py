"""Profiling jobs for source tables, columns and value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecourse.functions.text import trim_or_null
from duecourse.operators.integrity import Tables
from duecourse.operators.profiling import (
    column_counts,
    summarize_distributions,
    numeric_value_counts,
    row_counts,
)
from duecourse.operators.reshape import union_with_label
from duecourse.operators.sketches import (
    distinct_estimates,
    find_heavy_hitters,
    quantile_estimates,
)
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import CUSTOMERS, ENTITY_TABLES, ITEMS, ORDERS

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_RANK_ERROR = 0.005

HEAVY_HITTER_THRESHOLD = 0.005
HEAVY_HITTER_ERROR = 0.001
JOIN_COLUMNS = {
    ITEMS: ("order_id", "product_id", "seller_id"),
    ORDERS: ("customer_id",),
    CUSTOMERS: ("customer_unique_id",),
}


def profile_columns(tables: Tables) -> DataFrame:
    """Return the data type and the row, null and blank counts for every column of every table."""
    return union_with_label(
        "table_name", {name: column_counts(df) for name, df in tables.items()}
    )


def profile_numeric_columns(tables: Tables) -> DataFrame:
    """Compute exact distribution statistics for every numeric column of every table."""
    value_counts = {name: numeric_value_counts(df) for name, df in tables.items()}
    return summarize_distributions(
        union_with_label("table_name", value_counts), ["table_name", "column_name"]
    )


def source_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts for the six required tables, or raise an error listing all missing ones."""
    return row_counts(Source(spark, source).as_stored(*ENTITY_TABLES))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """List every source column with its data type and its row, null and blank counts."""
    return profile_columns(Source(spark, source).discover())


def numeric_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the range, mean, standard deviation and exact median of each numeric source column."""
    return profile_numeric_columns(Source(spark, source).discover())


def approx_numeric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate tail percentiles and quartiles of numeric source columns without shuffling rows."""
    estimates = {
        name: quantile_estimates(df, PERCENTILES, QUANTILE_RANK_ERROR)
        for name, df in Source(spark, source).discover().items()
    }
    return union_with_label("table_name", estimates)


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each source column's cardinality, to distinguish keys from categorical columns."""
    tables = Source(spark, source).discover()
    return union_with_label(
        "table_name", {name: distinct_estimates(df) for name, df in tables.items()}
    )


def approx_heavy_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find join keys that make up at least 0.5% of a column, such as placeholders and resellers."""
    heavy_hitters = {}
    for name, df in Source(spark, source).tables(*JOIN_COLUMNS).items():
        join_keys = [
            trim_or_null(col(column)).alias(column) for column in JOIN_COLUMNS[name]
        ]
        heavy_hitters[name] = find_heavy_hitters(
            df.select(*join_keys), HEAVY_HITTER_THRESHOLD, HEAVY_HITTER_ERROR
        )
    return union_with_label("table_name", heavy_hitters)

"""Helpers for reading corpus tables and keeping intermediate tables small."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from duecourse.session import temporary_settings
from duecourse.sources.workspace import materialize, materialize_step

STEP_SETTINGS = {
    # Shuffle files are as large as the corpus and not needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins on potentially skewed keys use materialized tables, so AQE can split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a source directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace null with an empty string, preserving its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Catalyst could otherwise inline the expression into a lambda and re-evaluate it per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), null_to_empty("text"))


def deduplicate_by_id(df: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Drop rows with a null key and deduplicate the rest, keeping the maximum row per key.

    Rows are compared column by column, with nulls sorting first. If the keys are already unique,
    this costs one scan of the key columns and the other columns are not shuffled.
    """
    keys = list(keys)
    for column in keys:
        df = df.where(col(column).isNotNull())
    duplicate_keys = df.groupBy(keys).count().where(col("count") > 1).select(keys)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys)
    duplicate_rows = df.join(duplicate_keys, keys, "left_semi")
    deduped = (
        duplicate_rows.groupBy(keys)
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )
    return (
        df.join(duplicate_keys, keys, "left_anti")
        .unionByName(deduped)
        .select(*df.columns)
    )


def stored_step(
    spark: SparkSession, step: Callable[..., DataFrame], *inputs
) -> DataFrame:
    """Materialize ``step(*inputs)`` in the shared directory; clean up scratch and shuffle data."""
    with temporary_settings(spark, STEP_SETTINGS):
        return materialize_step(spark, step, *inputs)

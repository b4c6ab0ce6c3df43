"""SparkSession setup for the CLI and session configuration helpers for jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_HOT_KEY_ROWS_SETTING = "spark.duecourse.minHotRows"
DEFAULT_MIN_HOT_KEY_ROWS = 10_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Numeric overflow must fail the job instead of producing null amounts.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A job generates several hundred classes. Cache them to avoid recompiling for every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings; master and resources come from spark-submit."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("duecourse")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is processed by one task, regardless of skew."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS)))

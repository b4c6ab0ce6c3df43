"""Foreign key discovery based only on column values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegralType, StringType, StructField

from duecourse.functions.amounts import safe_divide
from duecourse.functions.names import named
from duecourse.functions.text import trim_or_null
from duecourse.operators.integrity import Tables, key_sizes
from duecourse.operators.joins import join_dimension
from duecourse.operators.reshape import (
    explode_records,
    conform_to_schema,
    empty_frame,
    union_all,
)
from duecourse.sources.catalog import Source
from duecourse.sources.workspace import materialize, materialize_step

#: Minimum percentage of distinct values for a column to be considered a candidate key.
MIN_UNIQUENESS_PERCENT = 90
#: Minimum percentage of a column's values that must occur in a candidate key to infer a reference.
MIN_CONTAINMENT_PERCENT = 90

REFERENCES_SCHEMA = (
    "child_table string, child_column string, parent_table string, parent_column string, "
    "child_values bigint, matched_values bigint, parent_values bigint, parent_distinct bigint, "
    "containment double"
)


def find_references(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find string and integer columns whose values mostly occur in another table's candidate key.

    This avoids pairwise column joins. One scan aggregates to a row per column and value, then a
    single join on value matches the columns that share it, so frequent values cannot skew the join.
    """
    columns = [
        (table, field)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    if not columns:
        return empty_frame(spark, REFERENCES_SCHEMA)
    value_counts_df = materialize(_count_values(tables, columns))
    stats_df = materialize(
        value_counts_df.groupBy("column").agg(
            lit([table for table, _ in columns])[col("column")].alias("table"),
            lit([field.name for _, field in columns])[col("column")].alias("name"),
            F.sum("row_count").alias("values"),
            count("*").alias("distinct"),
        )
    )
    children_df = stats_df.drop("distinct").toDF(
        "column", "child_table", "child_column", "child_values"
    )
    parents_df = stats_df.where(
        100 * col("distinct") >= MIN_UNIQUENESS_PERCENT * col("values")
    ).toDF(
        "parent", "parent_table", "parent_column", "parent_values", "parent_distinct"
    )
    values_df = value_counts_df.select(
        col("column").alias("parent"), "is_text", "value"
    )
    parent_keys_df = join_dimension(
        values_df,
        parents_df.select("parent"),
        ["parent"],
        "left_semi",
        census=values_df,
    )
    overlaps_df = (
        value_counts_df.join(parent_keys_df, ["is_text", "value"])
        .groupBy("column", "parent")
        .agg(F.sum("row_count").alias("matched_values"))
    )
    matched = col("matched_values")
    total = col("child_values")
    references_df = (
        overlaps_df.join(children_df, "column")
        .join(parents_df, "parent")
        .where(col("child_table") != col("parent_table"))
        .where(100 * matched >= MIN_CONTAINMENT_PERCENT * total)
    )
    return conform_to_schema(
        references_df.withColumn("containment", safe_divide(matched, total)),
        REFERENCES_SCHEMA,
    )


def discover_references(spark: SparkSession, source: str) -> DataFrame:
    """Infer likely foreign keys for a source that does not declare any.

    Strings are trimmed of spaces, and null and empty values are ignored. Column names are not
    considered, so the result may include coincidental matches. All counts are exact.
    """
    return materialize_step(
        spark, find_references, spark, Source(spark, source).discover()
    )


def _count_values(tables: Tables, columns: list[tuple[str, StructField]]) -> DataFrame:
    """Return the ``row_count`` per ``value`` and ``column`` (an index into ``columns``)."""
    records_by_table: dict[str, list[dict[str, Column | int]]] = {}
    for index, (table, field) in enumerate(columns):
        is_text = isinstance(field.dataType, StringType)
        value = trim_or_null(named(field.name).cast("string"))
        records_by_table.setdefault(table, []).append(
            {"column": index, "is_text": is_text, "value": value}
        )
    values_df = union_all(
        tables[table].select(explode_records(records))
        for table, records in records_by_table.items()
    )
    return key_sizes(values_df.where(col("value").isNotNull()), values_df.columns)

"""Helpers to union, label and reshape DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    named_struct,
    posexplode,
)
from pyspark.sql.types import StructType

from duecourse.functions.names import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, storing each one's mapping key in the column named by ``label_col``."""
    return union_all(labelled(df, **{label_col: name}) for name, df in dfs.items())


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that explodes each row into one row per record of columns or literals."""
    cached_lit = cache(lit)

    def to_column(value: object) -> Column:
        return cached_lit(value) if isinstance(value, str) else lit(value)

    structs = [
        named_struct(*[to_column(arg) for item in record.items() for arg in item])
        for record in records
    ]
    return inline(array(*structs))


def labelled_aggregates(
    rows: DataFrame,
    labels: Sequence[Mapping[str, str | None]],
    **aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per record of string labels, with the aggregates at the matching index.

    All labels are encoded in one JSON literal, which keeps planning fast for hundreds of rows.
    """
    fields_ddl = ", ".join(f"{name} string" for name in labels[0])
    label_array = from_json(lit(json.dumps(labels)), f"array<struct<{fields_ddl}>>")
    aggregated_df = rows.agg(
        *[array(*exprs).alias(name) for name, exprs in aggregates.items()]
    )
    metric_cols = [col(name)[col("_place")].alias(name) for name in aggregates]
    exploded_df = aggregated_df.select(
        "*", posexplode(label_array).alias("_place", "_labels")
    )
    return exploded_df.select("_labels.*", *metric_cols)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, reorder and cast columns to match the schema."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in fields]:
        return rows
    return rows.select(*[named(f.name).cast(f.dataType).alias(f.name) for f in fields])


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan that uses it."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).where(lit(False))

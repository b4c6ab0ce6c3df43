"""Cleaning reports: rejected rows, modified values and their impact on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, when

from duecourse.concurrency import run_in_parallel
from duecourse.functions.amounts import null_to_zero
from duecourse.operators.integrity import key_sizes
from duecourse.operators.profiling import summarize_distributions, numeric_value_counts
from duecourse.operators.reshape import labelled, union_with_label, union_all
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import CleanTables, normalize_translations
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import ENTITY_TABLES, ITEMS, PRODUCTS, TRANSLATIONS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import resolve_output_folder, scratch_scope


def cleaning_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine all raw rows that cleaning drops, and count them by table, key and reason.

    The rows are written unchanged to ``quarantine/<table>``, replacing its previous contents.
    """
    raw_tables = Source(spark, source).tables(*ENTITY_TABLES)
    quarantine_path = resolve_output_folder(spark, output) / "quarantine"

    def quarantine_rejects(table: str) -> DataFrame:
        rejected_df = Table(quarantine_path / table).replace(
            CLEANING_RULES[table].rejects(raw_tables[table])
        )
        return labelled(
            key_sizes(rejected_df, [*_record_key(table), "reason"]), table_name=table
        )

    with scratch_scope():
        return union_all(run_in_parallel(spark, quarantine_rejects, raw_tables))


def cleaning_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count the rewritten, nulled, imputed and floored values in retained rows, by table and column.

    Product categories are compared before they are translated.
    """
    raw_tables = Source(spark, source).tables(*ENTITY_TABLES)
    return union_with_label(
        "table_name",
        {name: CLEANING_RULES[name].changes(df) for name, df in raw_tables.items()},
    )


def duplicate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find the keys and columns where duplicate rows conflict, so deduplication loses a value."""
    raw_tables = Source(spark, source).tables(*ENTITY_TABLES)

    def find_conflicts(table: str) -> DataFrame:
        conflicts = CLEANING_RULES[table].conflicts(raw_tables[table])
        conflicts = conflicts.select(
            *_record_key(table), "column_name", "distinct_values", "row_count"
        )
        return labelled(conflicts, table_name=table)

    return union_all(run_in_parallel(spark, find_conflicts, raw_tables))


def raw_versus_clean_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the distribution of each numeric column at the ``raw`` and ``clean`` stages."""
    tables = CleanTables.read(spark, source)
    counts = union_all(
        labelled(numeric_value_counts(df), table_name=table, stage=stage)
        for table in ENTITY_TABLES
        for stage, df in {"raw": tables.raw[table], "clean": tables[table]}.items()
    )
    return summarize_distributions(counts, ["table_name", "column_name", "stage"])


def translation_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's translation status (ok, missing, blank or repeated) and usage counts."""
    tables = CleanTables.read(spark, source, PRODUCTS, TRANSLATIONS, ITEMS)
    category_usage = (
        CLEANING_RULES[PRODUCTS]
        .clean(tables.raw[PRODUCTS])
        .where(col("product_category_name").isNotNull())
        .join(key_sizes(tables[ITEMS], ["product_id"]), "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            count("*").alias("product_count"),
            null_to_zero(F.sum("row_count")).alias("item_count"),
        )
    )
    translation_counts = (
        normalize_translations(tables.raw[TRANSLATIONS])
        .groupBy("product_category_name")
        .agg(count("*").alias("listed"), count("english_name").alias("named"))
    )
    status = (
        when(col("listed").isNull(), "missing")
        .when(col("listed") > 1, "repeated")
        .when(col("named") == 0, "blank")
        .otherwise("ok")
    )
    return category_usage.join(
        translation_counts, "product_category_name", "left"
    ).select(
        col("product_category_name").alias("category"),
        status.alias("status"),
        null_to_zero(col("listed")).alias("translation_rows"),
        "product_count",
        "item_count",
    )


def _record_key(table: str) -> list[Column]:
    """Return a table's key columns in a common schema, so results can be unioned across tables."""
    spec = CLEANING_RULES[table]
    record_number = (
        col(spec.number_column) if spec.number_column else lit(None).cast("int")
    )
    return [
        trim(spec.id_column).alias("record_id"),
        record_number.alias("record_number"),
    ]

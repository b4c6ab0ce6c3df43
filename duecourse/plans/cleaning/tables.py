"""Clean tables, defined as lazy views over the raw tables. The raw data is never modified."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from duecourse.concurrency import run_in_parallel
from duecourse.functions.amounts import null_to_zero
from duecourse.functions.text import lower_or_null
from duecourse.operators.integrity import key_sizes
from duecourse.operators.joins import join_dimension
from duecourse.operators.profiling import row_counts
from duecourse.operators.reshape import labelled, union_all
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.sources.catalog import Source
from duecourse.sources.declarations import RAW_PREFIX
from duecourse.sources.schemas import (
    CUSTOMERS,
    ENTITY_TABLES,
    FEATURE_INPUT_TABLES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)
from duecourse.sources.workspace import materialize

VIEW_NAMES = {
    table: "clean_" + table.removeprefix(RAW_PREFIX) for table in ENTITY_TABLES
}


class CleanTables:
    """Cleaned versions of the given raw tables, keyed by raw table name."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, source: str, *table_names: str) -> CleanTables:
        """Validate and load the named raw tables, defaulting to all feature input tables."""
        return cls(Source(spark, source).tables(*(table_names or FEATURE_INPUT_TABLES)))

    def __getitem__(self, name: str) -> DataFrame:
        return self._translated(name, CLEANING_RULES[name].clean(self.raw[name]))

    def settled(self, name: str) -> DataFrame:
        """Clean a table, shuffling only duplicate keys. Use the result within one scratch scope."""
        return self._translated(name, CLEANING_RULES[name].settle(self.raw[name]))

    def census(self, name: str) -> DataFrame:
        """Return a table normalized but not deduplicated, as a plain scan for hot key detection."""
        return CLEANING_RULES[name].repair_all(self.raw[name])

    @property
    def stored_items(self) -> DataFrame:
        """Clean items, materialized so repeated reads of the largest table deduplicate it only once."""
        return self._stored[0]

    @property
    def stored_products(self) -> DataFrame:
        """Clean products, materialized so their actual size determines the join strategy with items."""
        return self._stored[1]

    @cached_property
    def _stored(self) -> list[DataFrame]:
        spark = self.raw[ITEMS].sparkSession
        return run_in_parallel(
            spark, lambda name: materialize(self.settled(name)), [ITEMS, PRODUCTS]
        )

    def _translated(self, name: str, clean_df: DataFrame) -> DataFrame:
        if name == PRODUCTS:
            return translate_categories(
                clean_df, self.raw[TRANSLATIONS], self.census(PRODUCTS)
            )
        return clean_df


def normalize_translations(raw: DataFrame) -> DataFrame:
    """Normalize both name columns the same way as product categories, keeping duplicates."""
    return raw.select(
        lower_or_null(col("product_category_name")).alias("product_category_name"),
        lower_or_null(col("product_category_name_english")).alias("english_name"),
    )


def translate_categories(
    products: DataFrame,
    raw_translations: DataFrame,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Replace product category names with their English translation where one exists.

    A category with multiple translation rows fans out its products in the join. This is a source
    data defect, so ``translation_coverage`` and ``acceptance_checks`` report it rather than mask it.
    """
    translations = normalize_translations(raw_translations)
    return (
        join_dimension(
            products,
            translations,
            ["product_category_name"],
            "left",
            census=hot_key_source,
        )
        .withColumn(
            "product_category_name", coalesce("english_name", "product_category_name")
        )
        .select(*products.columns)
    )


def register_temp_views(tables: CleanTables) -> None:
    """Create or replace the six temp views, from ``clean_orders`` to ``clean_sellers``."""
    for table, view in VIEW_NAMES.items():
        tables[table].createOrReplaceTempView(view)


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's earliest row by purchase time, with trimmed ids and a lowercase status."""
    return CleanTables.read(spark, source, ORDERS)[ORDERS]


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the most complete row per order line, with null and negative amounts set to zero."""
    return CleanTables.read(spark, source, ITEMS)[ITEMS]


def clean_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return the largest payment per order and sequence number, zeroing null and negative amounts."""
    return CleanTables.read(spark, source, PAYMENTS)[PAYMENTS]


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate customers, preferring rows with a person id, and normalize city and state."""
    return CleanTables.read(spark, source, CUSTOMERS)[CUSTOMERS]


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate products, normalize their category and translate it to English where possible."""
    return CleanTables.read(spark, source, PRODUCTS, TRANSLATIONS)[PRODUCTS]


def clean_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per seller, with a lowercase city and an uppercase state."""
    return CleanTables.read(spark, source, SELLERS)[SELLERS]


def publish_clean_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the clean tables as temp views and return row and distinct key counts for each."""
    tables = CleanTables.read(spark, source)
    register_temp_views(tables)

    def count_rows_and_keys(table: str, view: str) -> DataFrame:
        counts = key_sizes(spark.table(view), CLEANING_RULES[table].key).agg(
            null_to_zero(F.sum("row_count")).alias("clean_rows"),
            count("*").alias("clean_keys"),
        )
        return labelled(counts, view_name=view, source_table=table)

    raw_counts = row_counts({table: tables.raw[table] for table in VIEW_NAMES})
    return (
        union_all(
            count_rows_and_keys(table, view) for table, view in VIEW_NAMES.items()
        )
        .join(raw_counts.toDF("source_table", "raw_rows"), "source_table")
        .select("view_name", "source_table", "raw_rows", "clean_rows", "clean_keys")
    )

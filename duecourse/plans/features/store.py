"""Building, publishing and exporting the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from duecourse.operators.integrity import require_unique
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.context import (
    label_orders,
    with_item_and_payment_features,
)
from duecourse.plans.features.history import HISTORY_COLUMNS, with_history_features
from duecourse.plans.orders import LABEL_COL
from duecourse.sources.csv import export_sorted, read_csv
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset
from duecourse.sources.tables import Table
from duecourse.sources.workspace import resolve_output_folder, scratch_scope

TABLE_NAME = "feature_store"
EXPORT_NAME = "feature_store_export"

# The published columns, in order. The delivery timestamp is excluded to prevent label leakage.
FEATURE_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "customer_key": "string",
    "customer_state": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "purchase_month": "int",
    "purchase_day_of_week": "int",
    "item_count": "bigint",
    "item_value_capped": "decimal(14,2)",
    "freight_value_capped": "decimal(14,2)",
    "avg_item_price_capped": "decimal(14,2)",
    "distinct_categories": "bigint",
    "product_category_bucket": "string",
    "distinct_seller_states": "bigint",
    "max_product_weight_g": "int",
    "payment_value": "decimal(14,2)",
    "max_payment_installments": "int",
    "payment_type_count": "bigint",
    "prior_customer_orders": "int",
    "days_since_prior_purchase": "int",
    "prior_three_order_value": "decimal(14,2)",
    "promised_delivery_days": "decimal(14,2)",
    "is_late_delivery": "int",
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)
CONTEXT_COLUMNS = tuple(name for name in FEATURE_COLUMNS if name not in HISTORY_COLUMNS)


def get_feature_schema(columns: Sequence[str] = FEATURE_COLUMNS) -> StructType:
    """Return the declared schema of the feature table, or of a subset of its columns."""
    return StructType.fromDDL(
        ", ".join(f"{name} {FEATURE_TYPES[name]}" for name in columns)
    )


def get_feature_table(output: ClusterPath) -> Table:
    """Return an output folder's feature table. Its properties hold the caps it was built with."""
    return Table(output / TABLE_NAME, ["order_id"])


def one_row_per_order(rows: DataFrame) -> DataFrame:
    """Validate that ``order_id`` is unique, as required before publishing feature rows."""
    return require_unique(rows, ["order_id"])


def finish_features(orders: DataFrame) -> DataFrame:
    """Add history to orders that have all other features, and select columns in schema order."""
    return with_history_features(orders.select(*CONTEXT_COLUMNS)).select(
        *FEATURE_COLUMNS
    )


def build_labelled_and_open_features(tables: CleanTables, caps: Caps) -> DataFrame:
    """Build feature rows for both labelled and open orders. Open orders have a null label."""
    return finish_features(
        with_item_and_payment_features(
            label_orders(tables, include_open=True), tables, caps
        )
    )


def publish_features(
    tables: CleanTables, output: ClusterPath, export: bool = False
) -> DataFrame:
    """Rebuild the feature table and optionally its CSV export, and return the stored table.

    Both are staged and validated before either is published. The table is published first, so the
    current export always matches a published version, which it records as ``table_version``.
    """
    table = get_feature_table(output)
    staged_exports = []

    def validate_and_stage_export(stored_df: DataFrame) -> None:
        one_row_per_order(stored_df)
        if export:
            staged_exports.append(
                export_sorted(stored_df, output / EXPORT_NAME, ["order_id"])
            )

    with scratch_scope():
        caps = Caps.fit(tables.stored_items)
        features = finish_features(
            with_item_and_payment_features(label_orders(tables), tables, caps)
        )
        stored_df = table.replace(
            features, validate_and_stage_export, caps=caps.to_json()
        )
    for staged_export in staged_exports:
        staged_export.publish(table_version=table.version())
    return stored_df


def read_export(output: ClusterPath) -> DataFrame:
    """Read the current CSV export using the feature table's schema."""
    return read_csv(
        VersionedDataset(output / EXPORT_NAME).current_folder(), get_feature_schema()
    )


def feature_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and publish the labelled late-delivery feature table from the raw tables.

    It has one row per delivered order with non-null timestamps, a known customer and at least one
    item with a known product and seller.
    """
    return publish_features(
        CleanTables.read(spark, source), resolve_output_folder(spark, output)
    )


def get_or_build_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read the output folder's feature table, building it first if it does not exist."""
    folder = resolve_output_folder(spark, output)
    table = get_feature_table(folder)
    return table.read() if table.exists() else feature_store(spark, source, folder.uri)


def feature_store_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the stored feature table, and return each exported record with its ``position``.

    The table is built first if it does not exist in the output folder.
    """
    folder = resolve_output_folder(spark, output)
    features = get_or_build_features(spark, source, folder.uri)
    version = get_feature_table(folder).version()
    staged_export = export_sorted(
        features, folder / EXPORT_NAME, ["order_id"], numbered=True
    )
    return staged_export.publish(table_version=version)


def open_order_features(spark: SparkSession, source: str) -> DataFrame:
    """Return features for open orders, matching the values each would have once delivered."""
    tables = CleanTables.read(spark, source)
    features = build_labelled_and_open_features(tables, Caps.fit(tables.stored_items))
    return features.where(col(LABEL_COL).isNull()).drop(LABEL_COL)

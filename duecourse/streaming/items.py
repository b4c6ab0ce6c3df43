"""Streaming jobs that consume raw order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from duecourse.functions.text import trim_or_null
from duecourse.operators.integrity import Tables, find_orphan_values
from duecourse.operators.joins import add_membership_flags, filter_by_keys
from duecourse.operators.profiling import column_counts
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.sources.schemas import ITEM_FOREIGN_KEYS, ITEMS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import materialize, resolve_output_folder
from duecourse.streaming.jobs import StreamJob

DEFECTS_SCHEMA = (
    "seller_id string, row_count bigint, negative_prices bigint, negative_freights bigint, "
    "orphan_orders bigint, orphan_products bigint, orphan_sellers bigint"
)


def build_clean_items_job(items: DataFrame, output: str | None = None) -> StreamJob:
    """Build a job that deduplicates and cleans raw items and upserts them into ``clean_order_items``.

    The state store holds the highest-ranked raw row per key, so a higher-ranked row replaces it no
    matter how late it arrives, and a batch never needs to read the target table.
    """
    rule = CLEANING_RULES[ITEMS]
    target = Table(
        resolve_output_folder(items.sparkSession, output) / "clean_order_items",
        rule.key,
    )
    return StreamJob.upserting(rule.clean(items), target)


def build_item_profile_job(items: DataFrame, output: str | None = None) -> StreamJob:
    """Build a job that updates ``item_profile`` from one state row, without rescanning earlier items."""
    profile = column_counts(items, with_moments=True).drop("position", "data_type")
    target = Table(
        resolve_output_folder(items.sparkSession, output) / "item_profile",
        ["column_name"],
    )
    return StreamJob.upserting(profile, target, "complete")


def build_item_defects_job(
    items: DataFrame, parent_tables: Tables, output: str | None = None
) -> StreamJob:
    """Build the ``item_defects`` job: running counts of negative amounts and orphan keys per seller.

    Counts are grouped by trimmed seller id. Foreign keys are checked against the raw orders,
    products and sellers in ``parent_tables``.
    """
    target = Table(
        resolve_output_folder(items.sparkSession, output) / "item_defects",
        ["seller_id"],
    )
    target.create_if_absent(StructType.fromDDL(DEFECTS_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(_count_defects_by_seller(batch_df, parent_tables))
        existing_counts = target.read_for(batch_counts.select("seller_id"))
        totals = [
            F.sum(name).alias(name) for name in batch_counts.drop("seller_id").columns
        ]
        target.merge(
            existing_counts.unionByName(batch_counts).groupBy("seller_id").agg(*totals),
            batch=batch_id,
        )

    return StreamJob(items, target, process_batch)


def _count_defects_by_seller(items: DataFrame, parent_tables: Tables) -> DataFrame:
    orphans = {}
    for parent, key in ITEM_FOREIGN_KEYS.items():
        # Shuffle only the parent rows this batch references, regardless of the parent table's size.
        referenced = filter_by_keys(
            parent_tables[key.parent], items.select(key.column).distinct()
        )
        orphans[f"orphan_{parent}s"] = find_orphan_values(
            items, referenced, key.column
        ).select(key.column)
    return (
        add_membership_flags(items, orphans)
        .groupBy(trim_or_null(col("seller_id")).alias("seller_id"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("price") < 0).alias("negative_prices"),
            count_if(col("freight_value") < 0).alias("negative_freights"),
            *[count_if(flag).alias(flag) for flag in orphans],
        )
    )

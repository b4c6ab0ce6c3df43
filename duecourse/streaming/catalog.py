"""Registry of streaming job factories, keyed by output table name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.rollups import ITEM_INPUT_TABLES
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from duecourse.streaming import items, orders, updates
from duecourse.streaming.jobs import StreamJob, read_feed


@dataclass(frozen=True)
class Inputs:
    """A job's input locations: the static tables and a landing folder with one subfolder per feed."""

    spark: SparkSession
    source: str
    landing: str
    files_per_batch: int | None = None

    def feed(self, table: str) -> DataFrame:
        """Return a streaming DataFrame of a raw table's incoming rows."""
        folder = ClusterPath(self.spark, self.landing) / table
        return read_feed(self.spark, folder.uri, table, self.files_per_batch)

    def fixed(self, *tables: str) -> CleanTables:
        """Read static tables, which do not change while the job runs."""
        return CleanTables.read(self.spark, self.source, *tables)


STREAM_JOBS: Mapping[str, Callable[[Inputs, str], StreamJob]] = {
    "clean_order_items": lambda inputs, output: items.build_clean_items_job(
        inputs.feed(ITEMS), output
    ),
    "item_profile": lambda inputs, output: items.build_item_profile_job(
        inputs.feed(ITEMS), output
    ),
    "item_defects": lambda inputs, output: items.build_item_defects_job(
        inputs.feed(ITEMS), inputs.fixed(ORDERS, PRODUCTS, SELLERS).raw, output
    ),
    "daily_late_rate": lambda inputs, output: orders.build_daily_late_rate_job(
        inputs.feed(ORDERS), output
    ),
    "customer_history": lambda inputs, output: orders.build_customer_history_job(
        inputs.feed(ORDERS), inputs.fixed(CUSTOMERS, *ITEM_INPUT_TABLES), output
    ),
    "order_features": lambda inputs, output: orders.build_order_features_job(
        {table: inputs.feed(table) for table in orders.STREAMED_TABLES},
        inputs.fixed(CUSTOMERS, *ITEM_INPUT_TABLES),
        output,
    ),
    "label_changes": lambda inputs, output: updates.build_label_changes_job(
        inputs.feed(ORDER_UPDATES), inputs.fixed(ORDERS)[ORDERS], output
    ),
    "overdue_alerts": lambda inputs, output: updates.build_overdue_alerts_job(
        inputs.feed(ORDER_UPDATES), inputs.fixed(ORDERS)[ORDERS], output
    ),
}

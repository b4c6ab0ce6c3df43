"""Streaming jobs that consume raw orders, alone or together with their items and payments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, struct, trim
from pyspark.sql.types import StructType

from duecourse.concurrency import run_in_parallel
from duecourse.functions.amounts import safe_divide
from duecourse.operators.joins import prefilter_by_keys
from duecourse.operators.reshape import union_all
from duecourse.operators.screens import KeyFilter, fingerprint
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps, fit_caps
from duecourse.plans.features.context import (
    enrich_orders,
    with_item_features,
    with_payment_features,
)
from duecourse.plans.features.history import compute_current_history
from duecourse.plans.features.rollups import (
    enrich_items,
    build_enriched_items,
    aggregate_item_amounts,
)
from duecourse.plans.features.store import CONTEXT_COLUMNS, get_feature_schema
from duecourse.plans.orders import (
    DELIVERED,
    LABEL_COL,
    has_outcome,
    in_raw_cohort,
    is_late,
)
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from duecourse.sources.tables import AppendLog, Table
from duecourse.sources.workspace import materialize, resolve_output_folder
from duecourse.streaming.jobs import StreamJob

STREAMED_TABLES = (ORDERS, ITEMS, PAYMENTS)

HISTORY_SCHEMA = (
    "customer_key string, order_count bigint, last_order_id string, "
    "last_purchase_timestamp timestamp_ntz, last_three_order_value decimal(14,2)"
)
_COUNTED_ORDERS_SCHEMA = (
    "order_id string, customer_key string, order_purchase_timestamp timestamp_ntz, "
    "item_value_capped decimal(14,2)"
)


def build_daily_late_rate_job(
    orders: DataFrame, output: str | None = None
) -> StreamJob:
    """Build the ``daily_late_rate`` job: the raw cohort's size and late rate per delivery date."""
    daily_stats = (
        orders.where(in_raw_cohort())
        .groupBy(col(DELIVERED).cast("date").alias("delivery_date"))
        .agg(count("*").alias("cohort_rows"), count_if(is_late()).alias("late_rows"))
        .withColumn("late_share", safe_divide(col("late_rows"), col("cohort_rows")))
    )
    root = resolve_output_folder(orders.sparkSession, output) / "daily_late_rate"
    return StreamJob.upserting(daily_stats, Table(root, ["delivery_date"]))


def build_customer_history_job(
    orders: DataFrame, static_tables: CleanTables, output: str | None = None
) -> StreamJob:
    """Build the ``customer_history`` job: the features for scoring each customer's next order.

    The state store holds the highest-ranked raw row per order. A higher-ranked row may reassign the
    order to another customer or make it ineligible, so each batch recomputes both the customers
    that gain an order and those that lose one. Customers and order values come from
    ``static_tables``.
    """
    spark = orders.sparkSession
    target = Table(
        resolve_output_folder(spark, output) / "customer_history", ["customer_key"]
    )
    target.create_if_absent(StructType.fromDDL(HISTORY_SCHEMA))
    counted_orders = Table(target.root / "_orders", ["order_id"])
    counted_orders.create_if_absent(StructType.fromDDL(_COUNTED_ORDERS_SCHEMA))
    amounts = aggregate_item_amounts(
        Caps.fit(static_tables.stored_items).apply(build_enriched_items(static_tables))
    )
    lookups = [
        amounts.select("order_id", "item_value_capped"),
        static_tables.settled(CUSTOMERS),
    ]
    order_values, customers = run_in_parallel(spark, materialize, lookups)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_ids = batch_df.select("order_id")
        old_rows = materialize(counted_orders.read_for(changed_ids))
        old_ids = old_rows.select("order_id")
        enriched = _label_batch(batch_df, customers).join(
            prefilter_by_keys(order_values, changed_ids), "order_id"
        )
        new_rows = materialize(enriched.select(*old_rows.columns))
        affected_customers = materialize(
            old_rows.unionByName(new_rows).select("customer_key").distinct()
        )
        unchanged_rows = counted_orders.read_for(affected_customers).join(
            old_ids, "order_id", "left_anti"
        )
        recomputed = compute_current_history(unchanged_rows.unionByName(new_rows))
        history = affected_customers.join(recomputed, "customer_key", "left")
        # Merge customers first: a replay needs the old order rows to find customers that lost an order.
        target.merge(history, col("order_count").isNull(), batch=batch_id)
        deleted_ids = old_ids.join(new_rows, "order_id", "left_anti")
        counted_orders.merge(
            union_all([new_rows, deleted_ids]),
            col("customer_key").isNull(),
            batch=batch_id,
        )

    return StreamJob(
        CLEANING_RULES[ORDERS].clean(orders), target, process_batch, "update"
    )


def build_order_features_job(
    feeds: Mapping[str, DataFrame],
    static_tables: CleanTables,
    output: str | None = None,
) -> StreamJob:
    """Build a job that updates ``order_features`` from separate raw order, item and payment feeds.

    An order's rows may arrive out of order and arbitrarily late, and a stream-stream join cannot
    revise its output. Instead, each feed's raw rows go to an append log, and each batch recomputes
    the affected orders. Caps are fitted on the items in ``static_tables`` on the first start and
    persisted for later runs.
    """
    spark = feeds[ORDERS].sparkSession
    target = Table(
        resolve_output_folder(spark, output) / "order_features", ["order_id"]
    )
    target.create_if_absent(get_feature_schema(CONTEXT_COLUMNS))
    caps_table = Table(target.root / "_caps")
    if not caps_table.exists():
        caps_table.replace(fit_caps(static_tables.settled(ITEMS)))
    caps = Caps.from_table(caps_table.read())
    customers, products, sellers = run_in_parallel(
        spark,
        lambda name: materialize(static_tables.settled(name)),
        [CUSTOMERS, PRODUCTS, SELLERS],
    )
    feed_logs = {
        name: _get_feed_log(target, name, feed) for name, feed in feeds.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log(name: str) -> None:
            feed_logs[name].merge(
                CLEANING_RULES[name].keyed(batch_df.select(f"{name}.*")), batch=batch_id
            )

        def read_clean_rows(name: str, key_filter: KeyFilter) -> DataFrame:
            raw_rows = feed_logs[name].read().select("raw.*")
            return CLEANING_RULES[name].settle(
                key_filter.passed(raw_rows, [trim("order_id")])
            )

        run_in_parallel(spark, append_to_log, STREAMED_TABLES)
        order_id_col = coalesce(*[col(name)["order_id"] for name in STREAMED_TABLES])
        affected_ids = batch_df.select(trim(order_id_col).alias("order_id")).dropna()
        orders = read_clean_rows(ORDERS, _build_order_id_filter(affected_ids)).where(
            has_outcome()
        )
        order_filter = _build_order_id_filter(orders)
        items, payments = run_in_parallel(
            spark, partial(read_clean_rows, key_filter=order_filter), [ITEMS, PAYMENTS]
        )
        enriched_items = enrich_items(items, products, sellers)
        with_items = with_item_features(
            _label_batch(orders, customers), enriched_items, caps, items
        )
        recomputed = with_payment_features(with_items, payments)
        # An order without an outcome can have a stale row to delete only if it is in this batch's orders feed.
        updated_ids = batch_df.select(
            trim(col(ORDERS)["order_id"]).alias("order_id")
        ).dropna()
        merge_ids = order_filter.passed(affected_ids, ["order_id"]).union(
            order_filter.rejected(updated_ids, ["order_id"])
        )
        features = recomputed.join(merge_ids.distinct(), "order_id", "right")
        target.merge(features, col(LABEL_COL).isNull(), batch=batch_id)

    # Union all three feeds into one query so that they share a checkpoint and a writer.
    combined_stream = union_all(
        feeds[name].select(struct("*").alias(name)) for name in STREAMED_TABLES
    )
    return StreamJob(combined_stream, target, process_batch, stateful=False)


def _get_feed_log(target: Table, name: str, feed: DataFrame) -> AppendLog:
    """Open a feed's append log of ``raw`` structs. Compaction keeps the highest-ranked row per key."""
    rule = CLEANING_RULES[name]
    feed_log = AppendLog(
        target.root / f"_{name}",
        lambda df: rule.survivors(df.select("raw.*")).select("raw"),
    )
    feed_log.create_if_absent(rule.keyed(feed).select("raw").schema)
    return feed_log


def _build_order_id_filter(orders: DataFrame) -> KeyFilter:
    return KeyFilter.of(orders.select(fingerprint(["order_id"])))


def _label_batch(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Label a batch of clean orders without shuffling unreferenced customers."""
    orders = orders.where(has_outcome())
    batch_customers = prefilter_by_keys(customers, orders.select("customer_id"))
    return enrich_orders(orders, batch_customers, census=orders)

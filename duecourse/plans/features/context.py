"""Order-level features that do not depend on other orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, month

from duecourse.concurrency import run_in_parallel
from duecourse.functions.amounts import null_to_zero
from duecourse.functions.times import day_of_week, rounded_days
from duecourse.operators.joins import join_dimension
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.rollups import (
    ITEM_INPUT_TABLES,
    build_enriched_items,
    aggregate_items,
    aggregate_payments,
)
from duecourse.plans.orders import (
    DELIVERED,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    has_outcome,
    is_open,
    late_label,
)
from duecourse.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS


def enrich_orders(
    orders: DataFrame, customers: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add customer, calendar and promised-delivery features and the label to clean orders.

    Orders with no matching customer are dropped. ``customer_key`` is ``customer_unique_id``,
    falling back to ``customer_id`` when null.
    """
    customer_dim = customers.select(
        "customer_id",
        coalesce("customer_unique_id", "customer_id").alias("customer_key"),
        "customer_state",
    )
    # Derive these before the join to avoid shuffling the status and timestamp columns they use.
    promised_days = rounded_days(col(PURCHASED_AT_COL), col(ESTIMATED_DELIVERY_COL))
    labelled = orders.withColumns(
        {"promised_delivery_days": promised_days, LABEL_COL: late_label()}
    )
    return join_dimension(
        labelled, customer_dim, ["customer_id"], census=census
    ).withColumns(
        {
            "purchase_month": month(PURCHASED_AT_COL),
            "purchase_day_of_week": day_of_week(col(PURCHASED_AT_COL)),
        }
    )


def label_orders(tables: CleanTables, include_open: bool = False) -> DataFrame:
    """Return enriched orders with a known outcome, optionally including open orders."""
    census = tables.census(ORDERS)
    orders, customers = run_in_parallel(
        census.sparkSession, tables.settled, [ORDERS, CUSTOMERS]
    )
    orders = orders.where(has_outcome() | is_open() if include_open else has_outcome())
    return enrich_orders(orders, customers, census)


def with_item_features(
    orders: DataFrame, enriched_items: DataFrame, caps: Caps, census: DataFrame
) -> DataFrame:
    """Add per-order item aggregates. Orders with no enriched items are dropped."""
    return orders.join(aggregate_items(caps.apply(enriched_items), census), "order_id")


def with_payment_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add per-order aggregates of clean payments, defaulting to zero for unpaid orders."""
    payment_features = aggregate_payments(payments, census=payments)
    defaults = {
        name: null_to_zero(col(name))
        for name in payment_features.columns
        if name != "order_id"
    }
    return orders.join(payment_features, "order_id", "left").withColumns(defaults)


def with_item_and_payment_features(
    orders: DataFrame, tables: CleanTables, caps: Caps
) -> DataFrame:
    """Add both item and payment features to enriched orders."""
    with_items = with_item_features(
        orders, build_enriched_items(tables), caps, tables.stored_items
    )
    return with_payment_features(with_items, tables.settled(PAYMENTS))


def modelled_orders(spark: SparkSession, source: str) -> DataFrame:
    """Load feature table orders with timestamps and item features, but no payments or history."""
    tables = CleanTables.read(spark, source, ORDERS, CUSTOMERS, *ITEM_INPUT_TABLES)
    items = tables.stored_items
    return with_item_features(
        label_orders(tables), build_enriched_items(tables), Caps.fit(items), items
    )


def labelled_orders(spark: SparkSession, source: str) -> DataFrame:
    """Label delivered orders of known customers as late or on time. Items are not required."""
    return label_orders(CleanTables.read(spark, source, ORDERS, CUSTOMERS)).select(
        "order_id",
        "customer_id",
        "customer_key",
        "customer_state",
        PURCHASED_AT_COL,
        DELIVERED,
        ESTIMATED_DELIVERY_COL,
        "purchase_month",
        "purchase_day_of_week",
        "promised_delivery_days",
        LABEL_COL,
    )

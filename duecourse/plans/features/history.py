"""Customer history features, computed from the orders that precede each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, min_by, when

from duecourse.functions.amounts import null_to_zero
from duecourse.functions.times import calendar_days
from duecourse.operators.sequences import (
    with_point_in_time_aggregates,
    running_count,
    preceding_values,
    running_max,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from duecourse.plans.features.context import modelled_orders
from duecourse.plans.features.rollups import ORDER_AMOUNT_TYPE
from duecourse.plans.orders import LABEL_COL, PURCHASED_AT_COL, outcome_known_at

HISTORY_COLUMNS = (
    "prior_customer_orders",
    "days_since_prior_purchase",
    "prior_three_order_value",
)
RECENT_ORDER_COUNT = 3


def with_history_features(orders: DataFrame) -> DataFrame:
    """Add the prior order count, days since the prior purchase, and prior three orders' value.

    Each customer's orders are sorted by purchase time, then by order id. Only labelled orders
    count as history, so open orders can be included to get features without affecting other rows.
    """
    is_labelled = col(LABEL_COL).isNotNull()
    prior_aggs = {
        "_orders": running_count(is_labelled),
        "_last_purchase": running_max(when(is_labelled, col(PURCHASED_AT_COL))),
        "_values": preceding_values(
            col("item_value_capped"), RECENT_ORDER_COUNT, where=is_labelled
        ),
    }
    history_cols = {
        "prior_customer_orders": col("_orders").cast("int"),
        "days_since_prior_purchase": calendar_days(
            col("_last_purchase"), col(PURCHASED_AT_COL)
        ),
        "prior_three_order_value": _sum_recent_values(col("_values")).cast(
            ORDER_AMOUNT_TYPE
        ),
    }
    with_aggs = with_running_aggregates(
        orders, ["customer_key"], [PURCHASED_AT_COL, "order_id"], prior_aggs
    )
    return with_aggs.withColumns(history_cols).drop(*prior_aggs)


def compute_current_history(orders: DataFrame) -> DataFrame:
    """Return each customer's latest order and the history that their next order will have."""
    newest_first = [desc(PURCHASED_AT_COL), desc("order_id")]
    recency = col("recency")
    recent_value = F.sum(when(recency <= RECENT_ORDER_COUNT, col("item_value_capped")))
    return (
        with_row_number(orders, ["customer_key"], newest_first, "recency")
        .groupBy("customer_key")
        .agg(
            count("*").alias("order_count"),
            min_by("order_id", recency).alias("last_order_id"),
            F.max(PURCHASED_AT_COL).alias("last_purchase_timestamp"),
            recent_value.cast(ORDER_AMOUNT_TYPE).alias("last_three_order_value"),
        )
    )


def compute_point_in_time_history(orders: DataFrame) -> DataFrame:
    """Aggregate a customer's orders placed and delivered before each labelled order's purchase."""
    aggregates = {
        "known_orders": running_count(),
        "known_late_orders": running_sum(col(LABEL_COL)),
        "known_value": running_sum(col("item_value_capped")),
        "known_purchase": running_max(col(PURCHASED_AT_COL)),
    }
    outcomes = orders.select(
        "order_id",
        "customer_key",
        PURCHASED_AT_COL,
        outcome_known_at().alias("known_at"),
        LABEL_COL,
        "item_value_capped",
    )
    return with_point_in_time_aggregates(
        outcomes, ["customer_key"], PURCHASED_AT_COL, "known_at", aggregates
    ).select(
        "order_id",
        "customer_key",
        "known_orders",
        "known_late_orders",
        col("known_value").cast("decimal(20,2)").alias("known_order_value"),
        calendar_days(col("known_purchase"), col(PURCHASED_AT_COL)).alias(
            "days_since_known_purchase"
        ),
    )


def customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the three history features for every order in the feature table."""
    input_cols = [
        "order_id",
        "customer_key",
        PURCHASED_AT_COL,
        "item_value_capped",
        LABEL_COL,
    ]
    history = with_history_features(modelled_orders(spark, source).select(*input_cols))
    return history.select("order_id", "customer_key", *HISTORY_COLUMNS)


def point_in_time_history(spark: SparkSession, source: str) -> DataFrame:
    """Return point-in-time customer history without data leakage.

    The feature table's history counts a prior order if it was eventually delivered, even when that
    was not yet known at purchase time. This counts an order only after its delivery.
    """
    return compute_point_in_time_history(modelled_orders(spark, source))


def _sum_recent_values(values: Column) -> Column:
    return sum(null_to_zero(get(values, i)) for i in range(RECENT_ORDER_COUNT))

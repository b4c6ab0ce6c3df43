"""Late delivery metrics by seller and route. Orders count once per seller, regardless of item count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from duecourse.functions.amounts import safe_divide
from duecourse.functions.times import elapsed_days
from duecourse.operators.joins import join_on, join_dimension
from duecourse.operators.quantiles import exact_quantiles
from duecourse.operators.sequences import (
    running_sum,
    with_trailing_sums,
    with_running_aggregates,
)
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.context import label_orders
from duecourse.plans.orders import (
    DELIVERED,
    SHIPPED_AT_COL,
    LABEL_COL,
    PURCHASED_AT_COL,
    late_rate_aggregates,
    outcome_known_at,
)
from duecourse.sources.schemas import CUSTOMERS, ITEMS, ORDERS, SELLERS
from duecourse.sources.workspace import materialize

SELLER_INPUT_TABLES = (ORDERS, CUSTOMERS, ITEMS, SELLERS)
LOOKBACK_PERIOD = timedelta(days=90)
ROUTE_COLUMNS = ["seller_state", "customer_state"]


def build_seller_orders(tables: CleanTables) -> DataFrame:
    """Return one row per labelled order and known seller, with state and earliest ``handover_due``."""
    order_sellers = (
        tables[ITEMS]
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("handover_due"))
    )
    hot_key_source = tables.census(ITEMS)
    matched_df = join_dimension(
        order_sellers, tables[SELLERS], ["seller_id"], census=hot_key_source
    )
    return join_dimension(
        matched_df, label_orders(tables), ["order_id"], census=hot_key_source
    )


def seller_late_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by number of late orders and count their missed carrier handover deadlines."""
    tables = CleanTables.read(spark, source, *SELLER_INPUT_TABLES)
    missed_handovers = count_if(col(SHIPPED_AT_COL) > col("handover_due"))
    seller_stats = materialize(
        build_seller_orders(tables)
        .groupBy("seller_id", "seller_state")
        .agg(*late_rate_aggregates(), missed_handovers.alias("missed_handovers"))
    )
    # Tied sellers share a rank, so only the few distinct late order counts need sorting.
    tie_counts = seller_stats.groupBy("late_orders").count()
    ranks = with_running_aggregates(
        tie_counts, [], [desc("late_orders")], {"worse": running_sum(col("count"))}
    )
    ranked_df = join_dimension(seller_stats, ranks, ["late_orders"])
    return ranked_df.select(
        *seller_stats.columns, (col("worse") + 1).alias("late_rank")
    )


def route_delivery_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute actual and promised delivery times for each seller state to customer state route."""
    tables = CleanTables.read(spark, source, *SELLER_INPUT_TABLES)
    deliveries = build_seller_orders(tables).select(
        "order_id",
        *ROUTE_COLUMNS,
        LABEL_COL,
        elapsed_days(col(PURCHASED_AT_COL), col(DELIVERED)).alias("real"),
        col("promised_delivery_days").cast("double").alias("promised"),
    )
    deliveries = materialize(deliveries.distinct().drop("order_id"))

    is_actual = col("column_name") == "real"
    duration_quantiles = (
        exact_quantiles(
            deliveries, ["real", "promised"], ROUTE_COLUMNS, median=0.5, p90=0.9
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.max(when(is_actual, col("median"))).alias("median_days"),
            F.max(when(is_actual, col("p90"))).alias("p90_days"),
            F.max(when(~is_actual, col("median"))).alias("median_promised_days"),
        )
    )
    route_stats = (
        deliveries.groupBy(*ROUTE_COLUMNS)
        .agg(*late_rate_aggregates())
        .drop("late_orders")
    )
    return join_on(route_stats, duration_quantiles, ROUTE_COLUMNS, nulls_match=True)


def seller_record_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    """For each order and seller, compute the seller's delivery stats for the 90 days before purchase."""
    tables = CleanTables.read(spark, source, *SELLER_INPUT_TABLES)
    known_at = outcome_known_at().alias("known_at")
    seller_orders = build_seller_orders(tables).select(
        "order_id", "seller_id", PURCHASED_AT_COL, known_at, LABEL_COL
    )
    sum_exprs = {"recent_orders": lit(1), "recent_late_orders": col(LABEL_COL)}
    return with_trailing_sums(
        seller_orders,
        ["seller_id"],
        PURCHASED_AT_COL,
        "known_at",
        LOOKBACK_PERIOD,
        sum_exprs,
    ).select(
        "order_id",
        "seller_id",
        *sum_exprs,
        safe_divide(col("recent_late_orders"), col("recent_orders")).alias(
            "recent_late_rate"
        ),
    )

"""Exploratory analysis of raw orders: delivery outcomes and customer order sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, count_if, desc, get, row_number, when

from duecourse.functions.times import calendar_days, period_start, is_out_of_order
from duecourse.operators.joins import join_many_to_many
from duecourse.operators.sequences import (
    running_count,
    preceding_values,
    with_running_aggregates,
)
from duecourse.plans.orders import (
    APPROVED_AT_COL,
    DELIVERED,
    SHIPPED_AT_COL,
    PURCHASED_AT_COL,
    STATUS_COL,
    in_raw_cohort,
    is_late,
    is_raw_status_delivered,
)
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import CUSTOMERS, ORDERS

UNIQUE_CUSTOMER_COL = "customer_unique_id"


def cohort_aggregates() -> list[Column]:
    """Build the ``cohort_rows`` and ``late_share`` aggregates for raw orders with a known outcome."""
    late_flag = when(in_raw_cohort(), is_late().cast("double"))
    return [count(late_flag).alias("cohort_rows"), avg(late_flag).alias("late_share")]


def target_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and late rate of raw delivered orders that have both delivery dates."""
    return Source(spark, source).table(ORDERS).agg(*cohort_aggregates())


def missing_delivery_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Count total rows and rows without a delivery date for each raw status value."""
    return (
        Source(spark, source)
        .table(ORDERS)
        .groupBy(STATUS_COL)
        .agg(
            count("*").alias("orders"),
            count_if(col(DELIVERED).isNull()).alias("missing_delivery_date"),
        )
        .orderBy(desc("orders"), STATUS_COL)
    )


def monthly_order_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report raw outcome coverage, out-of-order timestamps and late rate by purchase month."""
    timestamps = map(
        col, (PURCHASED_AT_COL, APPROVED_AT_COL, SHIPPED_AT_COL, DELIVERED)
    )
    return (
        Source(spark, source)
        .table(ORDERS)
        .groupBy(period_start(col(PURCHASED_AT_COL), "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_raw_status_delivered()).alias("delivered_rows"),
            *cohort_aggregates(),
            count_if(is_out_of_order(*timestamps)).alias("disordered_rows"),
        )
    )


def visit_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's delivered orders and compute the days since the previous order.

    The data is not cleaned, so this shows how duplicates and missing IDs affect order histories.
    """
    return _number_customer_orders(_load_delivered_orders(spark, source))


def visit_preview(spark: SparkSession, source: str, size: int = 20) -> DataFrame:
    """Preview the first ``size`` rows of :func:`visit_sequence` by customer and visit number."""
    customer_sort_key = col(UNIQUE_CUSTOMER_COL).asc_nulls_last()
    # Each row depends only on rows that sort before it, so the limit can be applied first.
    preview_df = (
        _load_delivered_orders(spark, source)
        .orderBy(customer_sort_key, *_purchase_sort_keys())
        .limit(size)
    )
    position = row_number().over(Window.orderBy(customer_sort_key, "visit_number"))
    return _number_customer_orders(preview_df).select(
        position.alias("position"), "order_id", "visit_number", "days_since_prior"
    )


def _load_delivered_orders(spark: SparkSession, source: str) -> DataFrame:
    tables = Source(spark, source).tables(ORDERS, CUSTOMERS)
    delivered_df = tables[ORDERS].where(
        (col(STATUS_COL) == "delivered") & col(DELIVERED).isNotNull()
    )
    return join_many_to_many(
        delivered_df.select("customer_id", "order_id", PURCHASED_AT_COL),
        tables[CUSTOMERS].select("customer_id", UNIQUE_CUSTOMER_COL),
        ["customer_id"],
    ).drop("customer_id")


def _purchase_sort_keys() -> list[Column]:
    return [col(PURCHASED_AT_COL).asc_nulls_last(), col("order_id").asc_nulls_last()]


def _number_customer_orders(orders_df: DataFrame) -> DataFrame:
    aggregates = {
        "earlier_visits": running_count(),
        "previous": preceding_values(col(PURCHASED_AT_COL)),
    }
    return with_running_aggregates(
        orders_df, [UNIQUE_CUSTOMER_COL], _purchase_sort_keys(), aggregates
    ).select(
        UNIQUE_CUSTOMER_COL,
        (col("earlier_visits") + 1).alias("visit_number"),
        "order_id",
        PURCHASED_AT_COL,
        calendar_days(get("previous", 0), col(PURCHASED_AT_COL)).alias(
            "days_since_prior"
        ),
    )

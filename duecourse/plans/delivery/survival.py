"""Survival analysis of time to delivery, treating open orders as right-censored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, product

from duecourse.functions.times import calendar_days, timestamp_ntz_literal
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.context import label_orders
from duecourse.plans.orders import DELIVERED, PURCHASED_AT_COL
from duecourse.sources.schemas import CUSTOMERS, ORDERS

LAST_OBSERVED_DATE = date(2023, 12, 31)


def compute_survival_curves(orders: DataFrame, last_observed: date) -> DataFrame:
    """Compute the Kaplan-Meier curve for each ``customer_state`` from delivered and open orders.

    Orders are first aggregated by age on the map side, so each window partition has one row per day.
    """
    end_time = coalesce(DELIVERED, timestamp_ntz_literal(last_observed))
    counts_by_age = (
        orders.withColumn("age_days", calendar_days(col(PURCHASED_AT_COL), end_time))
        .where(col("age_days") >= 0)
        .groupBy("customer_state", "age_days")
        .agg(count("*").alias("orders"), count(DELIVERED).alias("delivered_orders"))
    )
    state_window = Window.partitionBy("customer_state")
    at_risk = F.sum("orders").over(state_window.orderBy(desc("age_days")))
    conditional_survival = 1 - col("delivered_orders") / col("at_risk")
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "customer_state",
        "age_days",
        "at_risk",
        "delivered_orders",
        (col("orders") - col("delivered_orders")).alias("waiting_orders"),
        product(conditional_survival)
        .over(state_window.orderBy("age_days"))
        .alias("undelivered_share"),
    )


def delivery_survival(
    spark: SparkSession, source: str, last_observed: date = LAST_OBSERVED_DATE
) -> DataFrame:
    """Estimate the share of orders still undelivered after each day, per customer state.

    Using only delivered orders underestimates delivery time, as the slowest have not arrived yet.
    Open orders are therefore censored at their age on ``last_observed``. Negative ages are excluded.
    """
    tables = CleanTables.read(spark, source, ORDERS, CUSTOMERS)
    return compute_survival_curves(
        label_orders(tables, include_open=True), last_observed
    )

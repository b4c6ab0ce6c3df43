"""Late delivery metrics by segment and over time.

Window functions in this module run on orders pre-aggregated to one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    grouping,
    lit,
    sequence,
    unix_date,
    when,
)

from duecourse.functions.amounts import null_to_zero, safe_divide
from duecourse.functions.text import concat_matching_names
from duecourse.functions.times import elapsed_hours, period_start
from duecourse.operators.quantiles import quantiles_of_counts, value_counts
from duecourse.operators.reshape import explode_records, union_all
from duecourse.operators.sequences import running_sum, with_running_aggregates
from duecourse.plans.cleaning.tables import CleanTables, clean_orders
from duecourse.plans.features.context import (
    label_orders,
    labelled_orders,
    modelled_orders,
)
from duecourse.plans.orders import (
    ABANDONED_STATUSES,
    APPROVED_AT_COL,
    DELIVERED,
    SHIPPED_AT_COL,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    has_delivery_estimate,
    has_status,
    late_rate_aggregates,
)
from duecourse.sources.schemas import CUSTOMERS, ORDERS
from duecourse.sources.workspace import materialize

SEGMENT_COLUMNS = {
    "state": "customer_state",
    "category": "product_category_bucket",
    "month": "purchase_month",
}
DELIVERY_STAGES = {
    "approval": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "handling": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "transit": (SHIPPED_AT_COL, DELIVERED),
}
TRAILING_DAYS = 28


def compute_segment_late_rates(features: DataFrame) -> DataFrame:
    """Compute late rates for every combination of state, category bucket and month, with subtotals."""
    grouped_by = concat_matching_names(
        **{name: grouping(column) == 0 for name, column in SEGMENT_COLUMNS.items()}
    )
    late_value = F.sum(when(col(LABEL_COL) == 1, col("item_value_capped")))
    segments = features.cube(*SEGMENT_COLUMNS.values()).agg(
        *late_rate_aggregates(),
        null_to_zero(late_value).cast("decimal(24,2)").alias("late_item_value"),
        grouped_by.alias("grouped_by"),
    )
    segments = segments.replace("", "all", "grouped_by")
    return segments.select("grouped_by", *segments.drop("grouped_by").columns)


def compute_stage_durations(labelled_df: DataFrame) -> DataFrame:
    """Compute order counts and duration statistics by purchase month, label and delivery stage."""
    cohort_columns = ["month_start", LABEL_COL]
    stage_hours = labelled_df.select(
        period_start(col(PURCHASED_AT_COL), "month").alias("month_start"),
        LABEL_COL,
        *[
            elapsed_hours(*map(col, bounds)).alias(stage)
            for stage, bounds in DELIVERY_STAGES.items()
        ],
    )
    counts = value_counts(
        stage_hours, list(DELIVERY_STAGES), cohort_columns
    ).withColumnRenamed("column_name", "stage")
    counts = materialize(counts)
    group_columns = [*cohort_columns, "stage"]
    duration, weight = col("value"), col("weight")

    def count_orders_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, weight)))

    is_valid = duration >= 0
    totals = counts.groupBy(*group_columns).agg(
        count_orders_where(is_valid).alias("timed_count"),
        count_orders_where(duration.isNull()).alias("missing_count"),
        count_orders_where(~is_valid).alias("negative_count"),
        safe_divide(
            F.sum(when(is_valid, weight * duration)), count_orders_where(is_valid)
        ).alias("avg_hours"),
    )
    medians = quantiles_of_counts(
        counts.where(is_valid), group_columns, median_hours=0.5
    )
    return totals.join(medians.drop("value_count"), group_columns, "left")


def compute_trailing_late_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute daily counts and trailing 28-day late rates by customer state and delivery date."""
    trailing_window = (
        Window.partitionBy("customer_state")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    order_count = F.sum("order_count").over(trailing_window)
    late_count = F.sum("late_orders").over(trailing_window)
    return (
        labelled_df.groupBy(
            "customer_state", col(DELIVERED).cast("date").alias("delivery_date")
        )
        .agg(*late_rate_aggregates())
        .drop("late_rate")
        .withColumns({"orders_28d": order_count, "late_orders_28d": late_count})
        .withColumn(
            "late_rate_28d", safe_divide(col("late_orders_28d"), col("orders_28d"))
        )
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue clean orders at the start of each day in the purchase date range.

    Each order emits +1 on the first day it is counted and -1 on the first day it no longer is,
    so the cost does not depend on how long orders stay open.
    """
    is_missing_delivery_date = has_status("delivered") & col(DELIVERED).isNull()
    eligible_orders = orders.where(
        has_delivery_estimate()
        & ~has_status(*ABANDONED_STATUSES)
        & ~is_missing_delivery_date
    )
    open_date = _ceil_to_date(col(PURCHASED_AT_COL))
    close_date = _ceil_to_date(col(DELIVERED))
    overdue_date = greatest(
        open_date, date_add(col(ESTIMATED_DELIVERY_COL).cast("date"), 1)
    )
    deltas = [
        (col(PURCHASED_AT_COL).cast("date"), 1, 0, 0),
        (open_date, 0, 1, 0),
        (overdue_date, 0, 0, 1),
        (when(close_date.isNotNull(), greatest(open_date, close_date)), 0, -1, 0),
        (when(close_date.isNotNull(), greatest(overdue_date, close_date)), 0, 0, -1),
    ]
    fields = ("backlog_date", "purchases", "open", "overdue")
    daily_deltas = materialize(
        _sum_by_day(
            eligible_orders.select(
                explode_records(dict(zip(fields, d)) for d in deltas)
            )
        )
    )

    all_dates = explode(sequence(F.min("backlog_date"), F.max("backlog_date")))
    date_spine = daily_deltas.where(col("purchases") > 0).select(
        all_dates.alias("backlog_date")
    )
    gap_filled_df = _sum_by_day(
        union_all([daily_deltas, date_spine.withColumn("reported", lit(1))])
    )
    prior_totals = {
        "was_open": running_sum(col("open")),
        "was_overdue": running_sum(col("overdue")),
    }
    return (
        with_running_aggregates(gap_filled_df, [], ["backlog_date"], prior_totals)
        .where(col("reported") > 0)
        .select(
            "backlog_date",
            (col("was_open") + col("open")).alias("open_orders"),
            (col("was_overdue") + col("overdue")).alias("overdue_orders"),
        )
    )


def late_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Report late delivery rates by segment for the orders in the feature table."""
    return compute_segment_late_rates(modelled_orders(spark, source))


def delivery_stage_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compare payment approval, seller handling and transit times for late and on-time orders."""
    return compute_stage_durations(
        label_orders(CleanTables.read(spark, source, ORDERS, CUSTOMERS))
    )


def rolling_late_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report the trailing 28-day late rate for each customer state and delivery date."""
    return compute_trailing_late_rates(labelled_orders(spark, source))


def overdue_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Report daily counts of open orders and of those past their estimated delivery date."""
    return compute_daily_backlog(clean_orders(spark, source))


def _ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    return date_add((timestamp - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def _sum_by_day(deltas: DataFrame) -> DataFrame:
    sum_exprs = [
        null_to_zero(F.sum(name)).alias(name)
        for name in deltas.drop("backlog_date").columns
    ]
    return (
        deltas.where(col("backlog_date").isNotNull())
        .groupBy("backlog_date")
        .agg(*sum_exprs)
    )

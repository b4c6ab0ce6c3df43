"""Data quality checks for the order change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    when,
)

from duecourse.functions.text import trim_or_null
from duecourse.operators.integrity import key_sizes
from duecourse.operators.joins import (
    add_membership_flags,
    filter_by_keys,
    with_known_size,
)
from duecourse.operators.sequences import (
    preceding_values,
    running_max,
    with_running_aggregates,
)
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.updates import build_initial_states
from duecourse.plans.orders import STATUS_COL
from duecourse.sources.schemas import ORDER_UPDATES, ORDERS
from duecourse.sources.workspace import materialize

# Statuses grouped by order lifecycle stage. An order may skip stages but never moves backward.
STATUS_STAGES = (
    ("created",),
    ("approved", "invoiced", "processing"),
    ("shipped",),
    ("delivered",),
    ("canceled", "unavailable"),
)


def update_feed_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates, missing or unknown order IDs and out-of-order messages per update date.

    A message is ``stale`` if it arrived after one with a later timestamp for the same order.
    All of these would corrupt the state of a consumer that applies the feed in arrival order.
    """
    tables = CleanTables.read(spark, source, ORDERS, ORDER_UPDATES)
    order_id = trim_or_null(col("order_id")).alias("order_id")
    messages_df = key_sizes(
        tables.raw[ORDER_UPDATES], ["update_id", "updated_at", order_id]
    )
    messages_df = materialize(messages_df)
    updated_ids_df = messages_df.select("order_id").distinct()
    known_ids_df = filter_by_keys(
        tables.census(ORDERS).select("order_id"), updated_ids_df
    ).distinct()
    flagged_df = with_running_aggregates(
        add_membership_flags(messages_df, {"known": known_ids_df}),
        ["order_id"],
        ["update_id"],
        {"newest_seen": running_max(col("updated_at"))},
    )
    has_id = isnotnull("order_id")
    return flagged_df.groupBy(col("updated_at").cast("date").alias("update_date")).agg(
        count("*").alias("messages"),
        F.sum(col("row_count") - 1).alias("repeats"),
        count_if(~has_id).alias("without_order_id"),
        count_if(has_id & ~col("known")).alias("unknown_order"),
        count_if(has_id & (col("newest_seen") > col("updated_at"))).alias("stale"),
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences and distinct orders per status transition, and flag invalid transitions.

    An order's history is its cleaned row followed by its updates, sorted by timestamp and ID. Null
    counts as a status. ``is_impossible`` is true for a transition to an earlier stage, and null if
    either status has no stage.
    """
    raw_tables = CleanTables.read(spark, source, ORDERS, ORDER_UPDATES).raw
    rule = CLEANING_RULES[ORDERS]
    columns = ["order_id", "updated_at", "update_id", STATUS_COL]
    updates_df = rule.repair_all(raw_tables[ORDER_UPDATES]).select(columns)
    # Orders without updates have no transitions, and duplicate messages do not add any.
    updated_ids_df = with_known_size(updates_df.select("order_id").distinct())
    orders_df = rule.clean(rule.rows_with_id(raw_tables[ORDERS], updated_ids_df))
    states_df = build_initial_states(orders_df).select(columns).unionByName(updates_df)
    aggregates = {"before": preceding_values(col(STATUS_COL))}
    from_status = get("before", 0)
    to_status = col(STATUS_COL)
    return (
        with_running_aggregates(
            states_df, ["order_id"], ["updated_at", "update_id"], aggregates
        )
        .where(isnotnull("before") & ~from_status.eqNullSafe(to_status))
        .groupBy(from_status.alias("from_status"), to_status.alias("to_status"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "is_impossible",
            _get_stage_index(col("to_status")) < _get_stage_index(col("from_status")),
        )
    )


def _get_stage_index(status: Column) -> Column:
    return coalesce(
        *[
            when(status.isin(*statuses), index)
            for index, statuses in enumerate(STATUS_STAGES)
        ]
    )

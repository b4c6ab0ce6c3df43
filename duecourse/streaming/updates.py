"""Streaming jobs that consume the order change feed.

An order's state history is its clean row, if any, followed by its updates ordered by time and id.
Updates arrive out of order, so all states are stored and each batch reprocesses the full history of
every affected order. Late updates are therefore sequenced correctly and can revise earlier output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    greatest,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from duecourse.functions.times import timestamp_ntz_literal
from duecourse.operators.sequences import (
    preceding_values,
    running_min,
    with_running_aggregates,
)
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.features.updates import build_initial_states
from duecourse.plans.orders import ESTIMATED_DELIVERY_COL, is_open, late_label
from duecourse.sources.schemas import ORDERS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import materialize, resolve_output_folder
from duecourse.streaming.jobs import StreamJob

LABEL_CHANGES_SCHEMA = "update_id bigint, order_id string, updated_at timestamp_ntz, old_label int, new_label int"
ALERTS_SCHEMA = (
    "order_id string, overdue_since timestamp_ntz, resolved_at timestamp_ntz"
)


def build_label_changes_job(
    updates: DataFrame, orders: DataFrame, output: str | None = None
) -> StreamJob:
    """Build the ``label_changes`` job: one row per update that sets, flips or clears a late label.

    ``orders`` is a snapshot of the clean orders from before the feed started.
    """
    target = Table(
        resolve_output_folder(updates.sparkSession, output) / "label_changes",
        ["update_id"],
    )
    target.create_if_absent(StructType.fromDDL(LABEL_CHANGES_SCHEMA))
    state_table = _open_state_table(target, orders)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids = _record(state_table, batch_df, batch_id)
        history = with_running_aggregates(
            state_table.read_for(affected_ids),
            ["order_id"],
            ["updated_at", "update_id"],
            {"previous": preceding_values(col("label"))},
        )
        transitions = history.where(col("update_id").isNotNull()).withColumns(
            {"old_label": get("previous", 0), "new_label": col("label")}
        )
        target.merge(
            transitions, col("old_label").eqNullSafe(col("new_label")), batch=batch_id
        )

    return StreamJob(updates, target, process_batch)


def build_overdue_alerts_job(
    updates: DataFrame, orders: DataFrame, output: str | None = None
) -> StreamJob:
    """Build the ``overdue_alerts`` job: when each order became overdue and when it was resolved.

    An order is overdue while it is open past its estimated delivery time. The event-time clock is
    the maximum ``updated_at`` seen so far. Whenever it advances, orders whose due time has just
    passed are also checked, so an order can trigger an alert without receiving an update.
    """
    target = Table(
        resolve_output_folder(updates.sparkSession, output) / "overdue_alerts",
        ["order_id"],
    )
    target.create_if_absent(StructType.fromDDL(ALERTS_SCHEMA))
    state_table = _open_state_table(target, orders)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (max_updated_at,) = batch_df.agg(F.max("updated_at")).first()
        if max_updated_at is None:
            return
        prev_clock = datetime.fromisoformat(
            target.properties().get("clock", datetime.min.isoformat())
        )
        clock = max(prev_clock, max_updated_at)
        affected_ids = _record(state_table, batch_df, batch_id)
        due = col("due")
        newly_due = state_table.read_where(
            (due >= timestamp_ntz_literal(prev_clock))
            & (due < timestamp_ntz_literal(clock))
        )
        candidate_ids = materialize(
            affected_ids.unionByName(newly_due.select("order_id")).distinct()
        )
        alerts = _find_first_overdue_interval(
            state_table.read_for(candidate_ids), timestamp_ntz_literal(clock)
        )
        target.merge(
            candidate_ids.join(alerts, "order_id", "left"),
            col("overdue_since").isNull(),
            batch=batch_id,
            clock=clock.isoformat(),
        )

    return StreamJob(updates, target, process_batch)


def _select_label_and_due_time(states: DataFrame) -> DataFrame:
    """Select the state columns both jobs need, including the label and, for open orders, ``due``."""
    return states.select(
        "order_id",
        "update_id",
        "updated_at",
        late_label().alias("label"),
        when(is_open(), col(ESTIMATED_DELIVERY_COL)).alias("due"),
    )


def _open_state_table(target: Table, orders: DataFrame) -> Table:
    state_table = Table(target.root / "_states", ["order_id", "update_id"])
    if not state_table.exists():
        state_table.replace(_select_label_and_due_time(build_initial_states(orders)))
    return state_table


def _record(state_table: Table, raw_updates: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate and upsert a batch's states, and return their distinct order ids."""
    new_states = _select_label_and_due_time(
        CLEANING_RULES[ORDERS].repair_all(raw_updates)
    )
    state_table.merge(new_states.distinct(), batch=batch_id)
    return new_states.select("order_id").distinct()


def _find_first_overdue_interval(states: DataFrame, clock: Column) -> DataFrame:
    # Sort newest first so that each row's running aggregates cover the chronologically later states.
    lookahead_aggs = {
        "ended_at": running_min(col("updated_at")),
        "resolved_at": running_min(when(col("due").isNull(), col("updated_at"))),
    }
    newest_first = [desc("updated_at"), desc("update_id")]
    interval = struct(
        greatest("due", "updated_at").alias("overdue_since"), "resolved_at"
    )
    return (
        with_running_aggregates(states, ["order_id"], newest_first, lookahead_aggs)
        .where(col("due") < coalesce("ended_at", clock))
        .groupBy("order_id")
        .agg(min_by(interval, struct("updated_at", "update_id")).alias("spell"))
        .select("order_id", "spell.*")
    )

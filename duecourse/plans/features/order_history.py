"""Order version history (SCD Type 2), maintained incrementally from the update feed.

A late-arriving update can turn a no-op state into a real change. The table therefore stores every
state, one per order and timestamp, with a null version for states that repeat the previous one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, isnull, lit, struct, when

from duecourse.functions.times import timestamp_ntz_literal
from duecourse.operators.sequences import (
    running_count,
    preceding_values,
    running_min,
    group_total,
    with_running_aggregates,
)
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.updates import iter_pending_batches, build_initial_states
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import ORDER_UPDATES, ORDERS, SCHEMAS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import resolve_output_folder, scratch_scope

STATE_COLUMNS = [name for name in SCHEMAS[ORDERS].names if name != "order_id"]

_VERSION_KEY = ["order_id", "updated_at"]


def get_history_table(output: ClusterPath) -> Table:
    """Return an output folder's state history table. Read it with :func:`read_versions`."""
    return Table(output / "order_state_history", _VERSION_KEY)


def initialize_history(history: Table, orders: DataFrame) -> None:
    """Store the clean orders as initial versions, valid since before the feed began."""
    version_cols = {"version": lit(1), "valid_to": lit(None).cast("timestamp_ntz")}
    history.replace(build_initial_states(orders).withColumns(version_cols))


def merge_into_history(
    history: Table, raw_updates: DataFrame, **properties: int
) -> None:
    """Atomically merge a batch of updates and renumber the versions of the affected orders.

    Updates with the same order and timestamp are deduplicated, keeping the highest ``update_id``.
    Replays are idempotent.
    """
    with scratch_scope():
        updates = CLEANING_RULES[ORDERS].repair_all(raw_updates)
        existing_states = history.read_for(updates.select("order_id").distinct())
        states = (
            updates.unionByName(existing_states.select(updates.columns))
            .groupBy(_VERSION_KEY)
            .agg(F.max(struct("update_id", *STATE_COLUMNS)).alias("last"))
            .select(*_VERSION_KEY, "last.*")
        )
        history.merge(_with_version_numbers(states), **properties)


def read_versions(history: Table) -> DataFrame:
    """Return one row per order and ``version``, valid over ``[valid_from, valid_to)``.

    A null ``valid_from`` marks the initial snapshot, and a null ``valid_to`` the current version.
    """
    versions = history.read().where(col("version").isNotNull())
    valid_from = col("updated_at").alias("valid_from")
    return versions.select(
        "order_id", "version", valid_from, "valid_to", *STATE_COLUMNS
    )


def read_orders_as_of(history: Table, as_of: date) -> DataFrame:
    """Return a snapshot of the clean orders as of the given time."""
    as_of_ts = timestamp_ntz_literal(as_of)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    is_active = has_started & (isnull("valid_to") | (as_of_ts < col("valid_to")))
    return read_versions(history).where(is_active).select("order_id", *STATE_COLUMNS)


def order_state_history(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Bring the stored ``order_state_history`` up to date, and return all its versions.

    The table is initialized from the clean orders. Pending updates are merged in ``batches``
    ranges of update ids.
    """
    tables = CleanTables.read(spark, source, ORDERS, ORDER_UPDATES)
    history = get_history_table(resolve_output_folder(spark, output))
    if not history.exists():
        initialize_history(history, tables[ORDERS])
    for batch, properties in iter_pending_batches(
        history, tables.raw[ORDER_UPDATES], batches
    ):
        merge_into_history(history, batch, **properties)
    return read_versions(history)


def _with_version_numbers(states: DataFrame) -> DataFrame:
    state = struct(*STATE_COLUMNS)
    with_previous = with_running_aggregates(
        states, ["order_id"], ["updated_at"], {"before": preceding_values(state)}
    )
    flagged = with_previous.withColumn(
        "opens", ~state.eqNullSafe(get("before", 0))
    ).drop("before")
    is_new_version = col("opens")
    # Sort newest first, so that aggregates over preceding rows cover the later states.
    aggregates = {
        "valid_to": running_min(when(is_new_version, col("updated_at"))),
        "later": running_count(is_new_version),
        "versions": group_total(is_new_version.cast("int")),
    }
    version = when(is_new_version, col("versions") - col("later")).cast("int")
    with_aggs = with_running_aggregates(
        flagged, ["order_id"], [desc("updated_at")], aggregates
    )
    return with_aggs.withColumn("version", version)

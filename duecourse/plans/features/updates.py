"""Apply the order change feed to the stored orders and feature tables.

Each update contains the order's full state, and every update is newer than the raw snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from duecourse.concurrency import run_in_parallel
from duecourse.operators.integrity import Tables
from duecourse.operators.joins import with_known_size
from duecourse.operators.reshape import empty_frame, labelled
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.context import (
    enrich_orders,
    with_item_and_payment_features,
)
from duecourse.plans.features.store import (
    CONTEXT_COLUMNS,
    FEATURE_COLUMNS,
    get_feature_schema,
    get_feature_table,
    finish_features,
    one_row_per_order,
    publish_features,
)
from duecourse.plans.orders import has_outcome
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import (
    CUSTOMERS,
    FEATURE_INPUT_TABLES,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
)
from duecourse.sources.tables import Table
from duecourse.sources.workspace import (
    materialize,
    materialize_step,
    resolve_output_folder,
    scratch_scope,
)

#: The table property that stores the high-water mark: the highest update id applied so far.
APPLIED_UPDATE_PROPERTY = "applied_update_id"

_STORED_COLUMN_NAMES = {"update_id": "last_update_id", "updated_at": "last_updated_at"}


def build_initial_states(orders: DataFrame) -> DataFrame:
    """Convert clean orders to the update schema. Their null timestamp and id sort before any update."""
    update_column_types = {"update_id": "bigint", "updated_at": "timestamp_ntz"}
    return orders.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in update_column_types.items()}
    )


def get_latest_states(raw_updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update per order, breaking timestamp ties by highest update id."""
    updates = CLEANING_RULES[ORDERS].repair_all(raw_updates)
    state_columns = [
        name
        for name in updates.columns
        if name not in ("order_id", *_STORED_COLUMN_NAMES)
    ]
    latest_state = F.max(struct("updated_at", "update_id", *state_columns))
    return (
        updates.groupBy("order_id")
        .agg(latest_state.alias("newest"))
        .select("order_id", "newest.*")
    )


def iter_pending_batches(
    table: Table, raw_updates: DataFrame, batches: int
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield the updates not yet applied to a table, in at most ``batches`` ranges of update ids.

    Each batch comes with the properties that advance the high-water mark when committed with its
    changes. Ids increase in arrival order, so the filter can be pushed down to the feed scan.
    """
    update_id = col("update_id")
    last_applied_id = table.properties().get(APPLIED_UPDATE_PROPERTY)
    pending_updates = (
        raw_updates
        if last_applied_id is None
        else raw_updates.where(update_id > last_applied_id)
    )
    min_id, max_id = pending_updates.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is not None:
        ids_per_batch = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, ids_per_batch):
            end = min(start + ids_per_batch - 1, max_id)
            yield raw_updates.where(update_id.between(start, end)), {
                APPLIED_UPDATE_PROPERTY: end
            }


def merge_order_updates(
    orders: Table, raw_updates: DataFrame, **properties: int
) -> None:
    """Upsert one batch into the orders table, ignoring stale and replayed updates."""
    with scratch_scope():
        incoming = materialize(
            get_latest_states(raw_updates).withColumnsRenamed(_STORED_COLUMN_NAMES)
        )
        existing = orders.read_for(incoming.select("order_id"))
        joined = incoming.join(
            existing.select("order_id", _update_sort_key().alias("held")),
            "order_id",
            "left",
        )
        orders.merge(
            joined.where(isnull("held") | (_update_sort_key() > col("held"))),
            **properties,
        )


def compute_feature_changes(
    feature_table: Table, states: DataFrame, raw_tables: Tables, caps: Caps
) -> DataFrame:
    """Return the feature rows changed by the new order states, each with its ``change_type``.

    Only the changed orders are rebuilt from the raw tables. History is then recomputed from stored
    rows, only for the customers those orders belonged to before or after the update.
    """
    states = materialize(states)
    changed_ids = states.select("order_id")
    rebuilt_orders, previous_customers = run_in_parallel(
        states.sparkSession,
        materialize,
        [
            _build_context_features(states, raw_tables, caps),
            feature_table.read_for(changed_ids).select("customer_key"),
        ],
    )
    affected_customers = (
        rebuilt_orders.select("customer_key").unionByName(previous_customers).distinct()
    )
    old_features = materialize(feature_table.read_for(affected_customers))
    unchanged_orders = old_features.join(changed_ids, "order_id", "left_anti").select(
        *CONTEXT_COLUMNS
    )
    new_features = finish_features(unchanged_orders.unionByName(rebuilt_orders))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        old_features.select("order_id", struct(*FEATURE_COLUMNS).alias("old"))
        .join(
            new_features.select("order_id", struct(*FEATURE_COLUMNS).alias("new")),
            "order_id",
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(change_type.alias("change_type"), coalesce(new, old).alias("row"))
        .select("change_type", "row.*")
    )


def refresh_features(
    feature_table: Table, raw_updates: DataFrame, raw_tables: Tables
) -> DataFrame:
    """Apply pending updates to the feature table and return the changed rows.

    Updates can arrive out of order, so an order's latest state is selected from all its updates.
    Changes are merged by order id, so unique changes keep order ids unique in the new version.
    """
    spark = raw_updates.sparkSession
    caps = Caps.from_json(feature_table.properties()["caps"])

    def compute_batch_changes(batch: DataFrame) -> DataFrame:
        order_ids = materialize(
            CLEANING_RULES[ORDERS].keyed(batch).select("order_id").distinct()
        )
        states = get_latest_states(
            CLEANING_RULES[ORDERS].rows_with_id(raw_updates, order_ids)
        )
        return compute_feature_changes(feature_table, states, raw_tables, caps)

    changes = labelled(empty_frame(spark, get_feature_schema()), change_type="")
    for batch, properties in iter_pending_batches(
        feature_table, raw_updates, batches=1
    ):
        changes = materialize_step(spark, compute_batch_changes, batch)
        feature_table.merge(
            changes, col("change_type") == "deleted", one_row_per_order, **properties
        )
    return changes


def upsert_order_updates(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the update feed into ``current_orders`` so that each order has its latest state.

    The table is initialized from the clean orders. Pending updates are merged in ``batches`` ranges
    of update ids. Each is committed atomically, so the next run resumes where this one stopped.
    """
    tables = CleanTables.read(spark, source, ORDERS, ORDER_UPDATES)
    orders = Table(
        resolve_output_folder(spark, output) / "current_orders", ["order_id"]
    )
    if not orders.exists():
        orders.replace(
            build_initial_states(tables[ORDERS]).withColumnsRenamed(
                _STORED_COLUMN_NAMES
            )
        )
    for batch, properties in iter_pending_batches(
        orders, tables.raw[ORDER_UPDATES], batches
    ):
        merge_order_updates(orders, batch, **properties)
    return orders.read()


def feature_store_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the update feed to the feature table, building the table first if it does not exist.

    Returns the inserted, updated and deleted rows, including orders that had no update of their
    own but whose customer's history changed. The table keeps the caps it was built with.
    """
    raw_tables = Source(spark, source).tables(*FEATURE_INPUT_TABLES, ORDER_UPDATES)
    output_folder = resolve_output_folder(spark, output)
    if not get_feature_table(output_folder).exists():
        publish_features(CleanTables(raw_tables), output_folder)
    return refresh_features(
        get_feature_table(output_folder), raw_tables[ORDER_UPDATES], raw_tables
    )


def _update_sort_key() -> Column:
    return struct("last_updated_at", "last_update_id")


def _build_context_features(
    states: DataFrame, raw_tables: Tables, caps: Caps
) -> DataFrame:
    """Build the non-history features for the given orders, cleaning only the raw rows they need."""
    orders = states.where(has_outcome())
    keys_by_table = {
        ITEMS: orders.select("order_id"),
        PAYMENTS: orders.select("order_id"),
        CUSTOMERS: orders.select("customer_id").distinct(),
    }

    def filter_table(name: str) -> DataFrame:
        return with_known_size(
            CLEANING_RULES[name].rows_with_id(raw_tables[name], keys_by_table[name])
        )

    filtered_tables = dict(
        zip(
            keys_by_table,
            run_in_parallel(states.sparkSession, filter_table, keys_by_table),
        )
    )
    tables = CleanTables({**raw_tables, **filtered_tables})
    enriched_orders = enrich_orders(orders, tables[CUSTOMERS])
    return with_item_and_payment_features(enriched_orders, tables, caps).select(
        *CONTEXT_COLUMNS
    )

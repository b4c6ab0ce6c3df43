"""Test that merging order updates matches a full rebuild for any arrival order or batching."""

from __future__ import annotations

import pytest

from duecourse.plans.features import order_history
from duecourse.plans.features.store import get_feature_table
from duecourse.plans.features.updates import (
    feature_store_refresh,
    merge_order_updates,
    upsert_order_updates,
)
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import ORDER_UPDATES, ORDERS, SCHEMAS
from duecourse.sources.tables import Table
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    get_definition_rows,
)
from tests.sources import (
    parse_timestamp,
    generate_edge_case_tables,
    make_order,
    update,
    write_source,
)


def get_expected_features_by_order(source: str) -> dict[str, tuple]:
    return {
        row["order_id"]: tuple(row.values())
        for row in get_definition_rows(source, "feature_store")
    }


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, awkward, tmp_path, folder
):
    source_without_updates = write_source(
        tmp_path, {ORDERS: generate_edge_case_tables()[ORDERS]}
    )
    upsert_order_updates(spark, source_without_updates, folder.uri)
    orders_table = Table(folder / "current_orders")
    updates_df = Source(spark, awkward).table(ORDER_UPDATES)
    for batch_filter in (
        "updated_at >= '2023-05-01'",
        "updated_at < '2023-05-01'",
        "update_id % 2 = 0",
    ):
        merge_order_updates(orders_table, updates_df.where(batch_filter))
    assert_matches_definition(orders_table.read(), awkward, "upsert_order_updates")


@pytest.mark.usefixtures("as_if_large")
def test_refresh_matches_full_rebuild_after_interruption(
    spark, awkward, tmp_path, folder, monkeypatch
):
    current_orders = get_definition_rows(awkward, "upsert_order_updates")
    orders = [
        tuple(row[name] for name in SCHEMAS[ORDERS].names) for row in current_orders
    ]
    old = get_expected_features_by_order(awkward)
    new = get_expected_features_by_order(
        write_source(tmp_path, {**generate_edge_case_tables(), ORDERS: orders})
    )
    expected = [
        *[("deleted", *old[key]) for key in old.keys() - new.keys()],
        *[("inserted", *new[key]) for key in new.keys() - old.keys()],
        *[
            ("updated", *new[key])
            for key in old.keys() & new.keys()
            if old[key] != new[key]
        ],
    ]
    ids_without_updates = {
        row["order_id"] for row in current_orders if row["last_update_id"] is None
    }
    assert len({row[0] for row in expected}) == 3 and any(
        row[1] in ids_without_updates for row in expected
    )

    def raise_interrupt(df):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "duecourse.plans.features.updates.one_row_per_order", raise_interrupt
        )
        feature_store_refresh(spark, awkward, folder.uri)
    assert_same_rows(get_feature_table(folder).read().collect(), old.values())

    assert_same_rows(
        feature_store_refresh(spark, awkward, folder.uri).collect(), expected
    )
    assert_same_rows(get_feature_table(folder).read().collect(), new.values())


def test_second_refresh_is_a_noop(spark, small_sample, folder):
    assert feature_store_refresh(spark, small_sample, folder.uri).count() > 0
    assert feature_store_refresh(spark, small_sample, folder.uri).count() == 0
    assert get_feature_table(folder).version() == 2


def test_incremental_runs_process_only_new_updates(spark, awkward, tmp_path, folder):
    tables = generate_edge_case_tables()
    initial_updates = [row for row in tables[ORDER_UPDATES] if row[0] < 300]
    initial_source = write_source(
        tmp_path / "first", {**tables, ORDER_UPDATES: initial_updates}
    )
    for source in (initial_source, awkward, awkward):
        orders_df = upsert_order_updates(spark, source, folder.uri, batches=1)
        feature_store_refresh(spark, source, folder.uri)
    assert_matches_definition(orders_df, awkward, "upsert_order_updates")
    assert (
        Table(folder / "current_orders").version()
        == get_feature_table(folder).version()
        == 3
    )

    latest_orders = [
        tuple(row[name] for name in SCHEMAS[ORDERS].names)
        for row in orders_df.collect()
    ]
    rebuilt_features = get_expected_features_by_order(
        write_source(tmp_path / "rebuilt", {**tables, ORDERS: latest_orders})
    )
    assert_same_rows(
        get_feature_table(folder).read().collect(), rebuilt_features.values()
    )


def test_late_arriving_updates_split_and_merge_order_versions(spark, tmp_path, folder):
    def merge_and_read_versions(*updates: tuple) -> list[tuple]:
        batch_df = spark.createDataFrame(list(updates), SCHEMAS[ORDER_UPDATES])
        order_history.merge_into_history(history_table, batch_df)
        select_exprs = ("version", "day(valid_from)", "day(valid_to)", "order_status")
        return sorted(
            order_history.read_versions(history_table)
            .selectExpr(*select_exprs)
            .collect()
        )

    initial_order = make_order("a", "c1", "approved", "2023-01-01", None, "2023-02-10")
    order_history.order_state_history(
        spark, write_source(tmp_path, {ORDERS: [initial_order]}), folder.uri
    )
    history_table = order_history.get_history_table(folder)
    first_version = (1, None, 3, "approved")
    shipped_update = update(1, 3, "a", "shipped")
    noop_update = update(2, 9, " a", "SHIPPED")
    assert merge_and_read_versions(shipped_update, noop_update, shipped_update) == [
        first_version,
        (2, 3, None, "shipped"),
    ]

    split_versions = [
        first_version,
        (2, 3, 5, "shipped"),
        (3, 5, 9, None),
        (4, 9, None, "shipped"),
    ]
    assert (
        merge_and_read_versions(update(3, 5, "a", None), noop_update) == split_versions
    )
    for as_of, status in {"2023-01-01": "approved", "2023-02-05": None}.items():
        (state,) = order_history.read_orders_as_of(
            history_table, parse_timestamp(as_of)
        ).collect()
        assert state.order_status == status

    assert merge_and_read_versions(update(4, 5, "a", "shipped")) == [
        first_version,
        (2, 3, None, "shipped"),
    ]

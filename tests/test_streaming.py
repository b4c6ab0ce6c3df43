"""Test streaming job output after each micro-batch and after recovery from a mid-batch crash."""

from __future__ import annotations

import itertools
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duecourse.cli import main
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from duecourse.sources.tables import Table
from duecourse.streaming.catalog import STREAM_JOBS, Inputs
from tests.comparison import assert_same_rows, get_definition_rows
from tests.sources import (
    parse_timestamp,
    generate_edge_case_tables,
    make_item,
    money,
    make_order,
    update,
    write_source,
    write_table,
)

STATIC_TABLES = {
    CUSTOMERS: [("c1", "u1", None, None, "AA"), ("c2", None, None, None, "BB")],
    PRODUCTS: [("p", "telephony", 100, None, None, None)],
    SELLERS: [("s", None, None, "AA")],
    ITEMS: [make_item(f"o{n}", 1, "p", "s", min(n, 5), 1) for n in range(1, 7)],
}


class StreamHarness:
    """Write files to a job's landing directory and restart it from its checkpoint on each run."""

    def __init__(self, spark, base_dir: Path, job: str, static_tables=None):
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.job = job
        for table in (ORDERS, ITEMS, PAYMENTS, ORDER_UPDATES):
            (self.landing / table).mkdir(parents=True)
        self.inputs = Inputs(
            spark,
            write_source(base_dir / "source", static_tables or {}),
            str(self.landing),
        )
        self.numbers = itertools.count()

    def land(self, table: str, rows) -> None:
        write_table(self.landing / table / f"{next(self.numbers)}.parquet", table, rows)

    def run(self, *columns: str) -> list[tuple]:
        result_df = STREAM_JOBS[self.job](self.inputs, self.output).catch_up()
        return sorted(map(tuple, result_df.select(*columns or "*").collect()), key=repr)

    def crash(self) -> None:
        """Fail the job after the batch's first merge, before it is committed to the checkpoint."""
        original_merge = Table.merge

        def merge_and_crash(*args, **kwargs):
            original_merge(*args, **kwargs)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "merge", merge_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run()

    def feed_with_a_crash(self, table: str, rows) -> list[tuple]:
        self.land(table, rows[::2])
        self.run()
        self.land(table, rows[1::2])
        self.crash()
        return self.run()


def make_delivered_order(
    order_id: str, customer_id: str, purchase_day: int, status: str = "delivered"
) -> tuple:
    return make_order(
        order_id,
        customer_id,
        status,
        f"2023-01-{purchase_day:02}",
        "2023-02-01",
        "2023-02-05",
    )


def test_clean_items_match_batch_output(spark, tmp_path, awkward):
    stream = StreamHarness(spark, tmp_path, "clean_order_items")
    expected = [
        row.values() for row in get_definition_rows(awkward, "clean_order_items")
    ]
    assert_same_rows(
        stream.feed_with_a_crash(ITEMS, generate_edge_case_tables()[ITEMS]), expected
    )


def test_actual_price_takes_precedence_over_imputed_price(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "clean_order_items")
    assert stream.run() == []
    for price, expected_price in [(None, 0), (7, 7), (None, 7)]:
        stream.land(ITEMS, [make_item("o", 1, "p", "s", price)])
        assert stream.run("price") == [(expected_price,)]


def test_item_profile_counts_each_row_exactly_once(spark, tmp_path):
    rows = [make_item("o", 1, " ", "s", price) for price in (1, 2, 3, None)]
    profile = StreamHarness(spark, tmp_path, "item_profile").feed_with_a_crash(
        ITEMS, rows
    )
    assert len(profile) == 7
    assert ("price", 4, 1, None, 1.0, 3.0, 2.0, 1.0) in profile
    assert ("product_id", 4, 0, 4, None, None, None, None) in profile


@pytest.mark.usefixtures("as_if_large")
def test_item_defects_match_batch_audit(spark, tmp_path, awkward):
    tables = generate_edge_case_tables()
    stream = StreamHarness(spark, tmp_path, "item_defects", tables)
    rules = "negative_price negative_freight orphan_order orphan_product orphan_seller".split()
    expected = {}
    for row in get_definition_rows(awkward, "judged_items"):
        totals = expected.setdefault(
            (row["seller_id"] or "").strip(" ") or None, Counter()
        )
        totals.update(["rows", *[rule for rule in rules if row[rule]]])
    assert_same_rows(
        stream.feed_with_a_crash(ITEMS, tables[ITEMS]),
        [
            (key, *[totals[name] for name in ("rows", *rules)])
            for key, totals in expected.items()
        ],
    )


def test_daily_late_rate_includes_late_arriving_and_duplicate_rows(
    spark, tmp_path, awkward
):
    labels_by_day = {}
    for row in get_definition_rows(awkward, "judged_orders"):
        if row["cohort_label"] is not None:
            day = row["order_delivered_customer_date"].date()
            labels_by_day.setdefault(day, []).append(row["cohort_label"])
    stream = StreamHarness(spark, tmp_path, "daily_late_rate")
    assert_same_rows(
        stream.feed_with_a_crash(ORDERS, generate_edge_case_tables()[ORDERS]),
        [
            (day, len(labels), sum(labels), sum(labels) / len(labels))
            for day, labels in labels_by_day.items()
        ],
    )


def test_backfilled_file_is_read_regardless_of_modification_time(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "daily_late_rate")
    stream.land(ORDERS, [make_delivered_order("a", "c1", 1)] * 2)
    assert stream.run("cohort_rows") == [(2,)]
    stream.land(ORDERS, [make_delivered_order("b", "c1", 1)] * 10)
    old_mtime = time.time() - 90 * 86_400
    os.utime(stream.landing / ORDERS / "1.parquet", (old_mtime, old_mtime))
    assert stream.run("cohort_rows") == [(12,)]


def test_superseding_row_reassigns_or_removes_order_in_customer_history(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, "customer_history", STATIC_TABLES)
    stream.land(
        ORDERS, [make_delivered_order(f"o{n}", "c1", 10 + n) for n in (1, 2, 4)]
    )
    stream.land(ORDERS, [make_delivered_order("o3", "c2", 20)])
    assert stream.run() == [
        ("c2", 1, "o3", parse_timestamp("2023-01-20"), 3),
        ("u1", 3, "o4", parse_timestamp("2023-01-14"), 7),
    ]
    reassigned = make_delivered_order(" o3", "c1", 13)
    canceled = make_delivered_order("o4", "c1", 2, "canceled")
    stream.land(
        ORDERS,
        [
            reassigned,
            canceled,
            make_delivered_order("o5", "c1", 1),
            make_delivered_order("o1", "c2", 30),
        ],
    )
    stream.crash()
    assert stream.run() == [("u1", 4, "o3", parse_timestamp("2023-01-13"), 6)]


def test_order_features_are_independent_of_arrival_order(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "order_features", STATIC_TABLES)
    columns = ("order_id", "item_count", "item_value_capped", "payment_value")
    stream.land(
        ITEMS, [make_item("a", 1, "p", "s", None), make_item("b", 1, "p", "s", 2)]
    )
    stream.land(PAYMENTS, [("a", None, "voucher", 1, money(3))])
    stream.land(ORDERS, [make_delivered_order("b", "c1", 9)])
    assert stream.run(*columns) == [("b", 1, 2, 0)]

    # The price cap of 5 is already persisted, so changing the static items no longer affects it.
    write_table(Path(stream.inputs.source, f"{ITEMS}.parquet"), ITEMS, [])
    stream.land(
        ORDERS,
        [
            make_delivered_order("a", "c1", 5),
            make_delivered_order("b", "c1", 1, "canceled"),
        ],
    )
    stream.land(
        ITEMS, [make_item("a", 1, "p", "s", 4), make_item("a ", 2, "p", "s", 1000)]
    )
    stream.land(PAYMENTS, [("a", None, "voucher", 1, money(8))])
    stream.crash()
    assert stream.run(*columns) == [("a", 2, 9, 8)]


def test_late_arriving_update_revises_label_changelog(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, "label_changes", {ORDERS: [make_delivered_order("a", "c1", 1)]}
    )
    columns = ("update_id", "order_id", "old_label", "new_label")
    late_delivery = update(1, 20, "a", "delivered", "2023-02-11")
    new_order = update(2, 9, "new", "delivered", "2023-02-08")
    stream.land(
        ORDER_UPDATES,
        [late_delivery, late_delivery, new_order, update(3, 9, " ", "delivered")],
    )
    assert stream.run(*columns) == [(1, "a", 0, 1), (2, "new", None, 0)]

    out_of_order_update = update(4, 12, " a", " Delivered", "2023-02-11")
    stream.land(
        ORDER_UPDATES,
        [out_of_order_update, update(5, 9, "new", "canceled"), late_delivery],
    )
    stream.crash()
    assert stream.run(*columns) == [
        (2, "new", None, 0),
        (4, "a", 0, 1),
        (5, "new", 0, None),
    ]


def test_alerts_fire_on_event_time_and_are_retracted_by_updates(spark, tmp_path):
    due_dates = {"silent": "2023-02-05", "in_time": "2023-02-05", "slow": "2023-02-10"}
    orders = [
        make_order(order_id, "c1", None, "2023-01-01", None, due)
        for order_id, due in due_dates.items()
    ]
    stream = StreamHarness(spark, tmp_path, "overdue_alerts", {ORDERS: orders})
    no_update_alert = ("silent", parse_timestamp("2023-02-05"), None)

    stream.land(ORDER_UPDATES, [update(1, 10, None, "shipped")])
    assert stream.run() == [
        ("in_time", parse_timestamp("2023-02-05"), None),
        no_update_alert,
    ]

    stream.land(
        ORDER_UPDATES, [update(2, 5, "in_time", "canceled"), update(3, 12, "new", None)]
    )
    stream.crash()
    new_order_alert = ("new", parse_timestamp("2023-02-12"), None)
    assert stream.run() == [
        new_order_alert,
        no_update_alert,
        ("slow", parse_timestamp("2023-02-10"), None),
    ]

    postponed = update(4, 13, "slow", "shipped", promised="2023-02-25")
    stream.land(
        ORDER_UPDATES, [postponed, update(5, 15, "slow", "delivered", "2023-02-15")]
    )
    assert stream.run() == [
        new_order_alert,
        no_update_alert,
        ("slow", parse_timestamp("2023-02-10"), parse_timestamp("2023-02-15")),
    ]


def test_stream_command_processes_all_available_files(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "daily_late_rate")
    for _ in range(2):
        stream.land(ORDERS, [make_delivered_order("a", "c1", 1)])
    paths = [stream.inputs.source, stream.inputs.landing, stream.output]
    assert main(["stream", stream.job, *paths, "--files-per-batch", "1"], spark) == 0
    output_table = Table(ClusterPath(spark, stream.output) / stream.job)
    assert (
        output_table.read().first().cohort_rows == 2
        and output_table.properties()["batch"] == 1
    )

"""Check that rows with unique keys are not shuffled during cleaning or rewritten by later batches."""

from __future__ import annotations

import pytest

from duecourse.operators import screens
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.sources import tables
from duecourse.sources.schemas import ITEMS, ORDERS, PAYMENTS
from tests.comparison import assert_matches_definition
from tests.plans import count_shuffled_rows
from tests.sources import make_item, money
from tests.test_streaming import STATIC_TABLES, StreamHarness, make_delivered_order


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [0, 4, screens.MAX_WORDS])
def test_deduplicated_table_is_correct_and_shuffle_free_at_any_filter_size(
    spark, awkward, monkeypatch, words
):
    monkeypatch.setattr(screens, "MAX_WORDS", words)
    payments_df = CleanTables.read(spark, awkward, PAYMENTS).settled(PAYMENTS)
    assert_matches_definition(payments_df, awkward, "clean_order_payments")
    assert count_shuffled_rows(payments_df) == 0


def test_append_log_skips_replayed_batches_and_deduplicates_on_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 1)
    append_log = tables.AppendLog(folder, lambda df: df.distinct())
    append_log.create_if_absent(spark.range(0).schema)
    for batch_id in (0, 1, 1):
        append_log.merge(spark.range(batch_id, batch_id + 2), batch=batch_id)
    assert sorted(row.id for row in append_log.read().collect()) == [0, 1, 1, 2]
    append_log.merge(spark.range(2, 4), batch=2)
    assert sorted(row.id for row in append_log.read().collect()) == [0, 1, 2, 3]


def test_streamed_rows_are_written_once_across_batches(spark, tmp_path, rows_written):
    stream = StreamHarness(spark, tmp_path, "order_features", STATIC_TABLES)
    stream.land(ORDERS, [make_delivered_order("a", "c1", 5)])
    stream.land(
        ITEMS, [make_item("a", position, "p", "s", 1) for position in range(20)]
    )
    assert stream.run("item_count", "payment_value") == [(20, 0)]
    stream.land(PAYMENTS, [("a", 1, "voucher", 1, money(20))])
    assert stream.run("item_count", "payment_value") == [(20, 20)]
    assert rows_written("raw") == 22

"""Test running aggregates against brute-force results on regular and skewed groups."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from duecourse.operators.sequences import (
    with_point_in_time_aggregates,
    running_count,
    preceding_values,
    running_max,
    running_min,
    running_sum,
    with_trailing_sums,
    with_row_number,
    with_running_aggregates,
)

pytestmark = pytest.mark.usefixtures("any_size")


@pytest.fixture
def events(spark):
    timestamp_sql_prefix = "TIMESTAMP_NTZ '2023-03-01' + make_dt_interval"
    return spark.range(0, 300, 1, 4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 20 END AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
        f"{timestamp_sql_prefix}(pmod(hash(id, 1), 20)) AS asked",
        f"{timestamp_sql_prefix}(pmod(hash(id, 2), 20)) AS known",
    )


def test_running_aggregates_cover_exactly_the_preceding_rows(events):
    value_col = col("value")
    is_rare = col("id") % 70 < 2
    aggregates = {
        "rows": running_count(),
        "total": running_sum(value_col),
        "highest": running_max(value_col),
        "lowest": running_min(value_col),
        "last": preceding_values(value_col, 3),
        "last_rare": preceding_values(col("id"), 2, where=is_rare),
    }
    rows = (
        with_running_aggregates(events, ["key"], ["id"], aggregates)
        .orderBy("id")
        .collect()
    )
    assert len(rows) == 300
    for row in rows:
        preceding = [
            other for other in reversed(rows[: row.id]) if other.key == row.key
        ]
        values = [other.value for other in preceding if other.value is not None]
        assert (row.rows, row.total) == (len(preceding), sum(values))
        assert (row.highest, row.lowest) == (
            max(values, default=None),
            min(values, default=None),
        )
        assert row.last == ([other.value for other in preceding[:3]] or None)
        assert row.last_rare == (
            [other.id for other in preceding if other.id % 70 < 2][:2] or None
        )


def test_row_number_without_partition_keys_ranks_globally(events):
    ranked = with_row_number(events, [], [desc("id")], "place").collect()
    assert sorted((row.place, row.id) for row in ranked) == [
        (n + 1, 299 - n) for n in range(300)
    ]


def test_duplicate_rows_get_consecutive_row_numbers(events):
    duplicates_df = events.select(lit(1).alias("key"), lit(1).alias("value"))
    row_numbers = [
        row.place
        for row in with_row_number(duplicates_df, ["key"], ["value"], "place").collect()
    ]
    assert sorted(row_numbers) == list(range(1, 301))


def test_point_in_time_aggregates_exclude_events_at_as_of_time(events):
    rows = with_point_in_time_aggregates(
        events, ["key"], "asked", "known", {"facts": running_count()}
    ).collect()
    assert len(rows) == 300
    for row in rows:
        assert row.facts == sum(
            other.key == row.key and other.known < row.asked for other in rows
        )


def test_trailing_window_includes_lower_bound(events):
    lookback = timedelta(days=5)
    rows = with_trailing_sums(
        events, ["key"], "asked", "known", lookback, {"sum": col("value")}
    ).collect()
    assert len(rows) == 300
    for row in rows:
        window_rows = [
            r
            for r in rows
            if r.key == row.key and row.asked - lookback <= r.known < row.asked
        ]
        assert row.sum == sum(other.value or 0 for other in window_rows)

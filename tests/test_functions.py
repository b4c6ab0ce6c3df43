"""Edge-case tests for column expressions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from duecourse.functions.amounts import clip_upper, floor_at_zero, safe_divide, to_money
from duecourse.functions.text import (
    bucket_category,
    is_blank,
    lower_or_null,
    is_full_match,
)
from duecourse.functions.times import (
    calendar_days,
    day_of_week,
    elapsed_hours,
    rounded_days,
    is_out_of_order,
    timestamp_ntz_literal,
)
from tests.sources import parse_timestamp


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def text(value):
    return lit(value).cast("string")


def time(value):
    return (
        timestamp_ntz_literal(parse_timestamp(value))
        if value
        else lit(None).cast("timestamp_ntz")
    )


def test_lower_or_null_trims_only_spaces(spark):
    normalized = [lower_or_null(text(value)) for value in (" ÉCO ", "\t", "  ", None)]
    assert evaluate(spark, *normalized) == ["éco", "\t", None, None]


def test_is_blank_matches_only_ascii_whitespace(spark):
    blank_flags = [
        is_blank(text(value)) for value in ("", " \t\n\v\f\r", "\xa0", " a", "\0", None)
    ]
    assert evaluate(spark, *blank_flags) == [True, True, False, False, False, None]


def test_is_full_match_rejects_trailing_newline(spark):
    matches = [is_full_match(text(value), "A|BC") for value in ("BC", "BC\n", "AC")]
    assert evaluate(spark, *matches) == [True, False, False]


def test_bucket_category_handles_listed_unlisted_and_null_values(spark):
    buckets = [
        bucket_category(text(value), ["toys"]) for value in ("toys", "tools", None)
    ]
    assert evaluate(spark, *buckets) == ["toys", "other", "unknown"]


def test_floor_clip_and_safe_divide_edge_cases(spark):
    null_int = lit(None).cast("int")
    assert evaluate(spark, *map(floor_at_zero, (null_int, lit(-3), lit(3)))) == [
        0,
        0,
        3,
    ]
    cap = Decimal("2.5")
    clipped = [
        clip_upper(lit(3), cap),
        clip_upper(lit(3), None),
        clip_upper(null_int, cap),
    ]
    assert evaluate(spark, *clipped, safe_divide(lit(0), lit(0))) == [
        cap,
        3,
        None,
        None,
    ]


def test_to_money_avoids_double_rounding(spark):
    item_count = 10**9
    means = [
        to_money(lit(total), lit(item_count))
        for total in (50 * item_count, 50 * item_count - 1)
    ]
    assert evaluate(spark, *means) == [Decimal("0.01"), Decimal("0.00")]


def test_rounded_days_rounds_half_away_from_zero(spark):
    start, half, below_half = (
        time(f"2023-01-01 00:{suffix}") for suffix in ("00", "07:12", "07:11.999999")
    )
    days = [
        rounded_days(start, half),
        rounded_days(half, start),
        rounded_days(start, below_half),
    ]
    assert evaluate(spark, *days) == [
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("0.00"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_time_functions_ignore_daylight_saving(spark):
    dst_gap_time = time("2023-03-12 02:30")
    assert evaluate(
        spark,
        elapsed_hours(time("2023-03-12 01:00"), dst_gap_time),
        day_of_week(dst_gap_time),
        calendar_days(time("2023-03-11 23:59"), time("2023-03-12 00:01")),
    ) == [1.5, 0, 1]


def test_is_out_of_order_compares_across_null_timestamps(spark):
    early = time("2023-01-01")
    late = time("2023-01-02")
    missing = time(None)
    timelines = [
        (late, missing, early),
        (early, early, late),
        (missing, missing, early),
    ]
    assert evaluate(spark, *[is_out_of_order(*timeline) for timeline in timelines]) == [
        True,
        False,
        False,
    ]

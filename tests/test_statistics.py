"""Test exact quantiles and profiles, and the error bounds of their approximations."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from duecourse.operators.profiling import (
    column_counts,
    summarize_distributions,
    numeric_value_counts,
    pairwise_correlations,
)
from duecourse.operators.quantiles import exact_quantiles
from duecourse.operators.sketches import find_heavy_hitters, quantile_estimates
from duecourse.plans.audit import profiles
from duecourse.plans.features.caps import Caps, approx_price_caps
from duecourse.plans.models.odds import compute_odds_ratios
from tests.comparison import assert_same_rows, get_definition_rows

NAN, INFINITY = math.nan, math.inf


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


def read_non_null_values(source: str, table: str, column: str) -> list:
    return pq.read_table(f"{source}/{table}.parquet")[column].drop_null().to_pylist()


def assert_within_rank_error(
    estimate, values: list, probability: float, rank_error: float
) -> None:
    if not values:
        assert estimate is None
        return
    values, value_count = sorted(values), len(values)
    min_rank = max(1, math.floor((probability - rank_error) * value_count))
    max_rank = min(value_count, math.ceil((probability + rank_error) * value_count) + 1)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_heavy_hitters_listed(heavy_hitters, values: list) -> None:
    counts, total = Counter(values), len(values)
    reported_keys = {row.key_value for row in heavy_hitters}
    assert reported_keys >= {
        value for value, count in counts.items() if count >= 0.005 * total
    }
    for row in heavy_hitters:
        assert row.value_count == total and counts[row.key_value] >= 0.004 * total
        assert abs(row.count_estimate - counts[row.key_value]) <= 0.001 * total


@pytest.mark.usefixtures("any_size")
def test_quantiles_interpolate_like_numpy(spark):
    rows = spark.range(900).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS key",
        "hash(id) / 7 AS varied",
        "CAST(nullif(id % 5, 4) AS DOUBLE) AS repeated",
    )
    probabilities = {"lowest": 0, "median": 0.5, "high": 0.975, "highest": 1}
    results = exact_quantiles(
        rows, ["varied", "repeated"], ["key"], **probabilities
    ).collect()
    rows = rows.collect()
    assert len(results) == 16
    for result in results:
        values = [row[result.column_name] for row in rows if row.key == result.key]
        values = [value for value in values if value is not None]
        assert result.value_count == len(values)
        expected = np.quantile(values, list(probabilities.values()))
        assert [result[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


def test_caps_are_exact_for_max_decimal_values(spark):
    items_df = spark.sql(
        "SELECT CAST(a AS DECIMAL(12, 2)) AS price, CAST(b AS DECIMAL(12, 2)) AS freight_value "
        "FROM VALUES (10, 0), (20, 0), (30, 9999999999.98), (1000, 9999999999.99) AS t(a, b)"
    )
    caps = Caps.fit(items_df)
    assert caps == Caps(Decimal("970.9"), Decimal("9999999999.9897"))
    assert Caps.from_json(caps.to_json()) == caps


def test_profiles_handle_special_values_and_column_names(spark):
    df = spark.range(1, 4).selectExpr(
        "CAST(NULL AS INT) AS `no.values`",
        "CAST(IF(id = 1, 7, NULL) AS SMALLINT) AS `one value`",
        "IF(id = 3, DOUBLE('NaN'), id) AS value",
        "IF(id = 1, 1, DOUBLE('Infinity')) AS weight",
    )
    assert_same_rows(
        summarize_distributions(numeric_value_counts(df), ["column_name"]).collect(),
        [
            ("no.values", 0, 3, None, None, None, None, None),
            ("one value", 1, 2, 7.0, 7.0, 7.0, None, 7.0),
            ("value", 3, 0, 1.0, NAN, NAN, NAN, 2.0),
            ("weight", 3, 0, 1.0, INFINITY, INFINITY, NAN, INFINITY),
        ],
    )
    assert [row.null_count for row in column_counts(df).collect()] == [3, 2, 0, 0]


def test_constant_column_has_null_correlation_and_unit_odds_ratio(spark):
    df = spark.range(0, 343, 1, 7).selectExpr(
        "1 AS constant",
        "IF(id % 2 = 0, id, NULL) AS even",
        "INT(id % 2) AS is_late_delivery",
        "-id AS reversed",
    )
    correlations_df = pairwise_correlations(df, df.columns).where(
        "'even' IN (feature_a, feature_b)"
    )
    assert_same_rows(
        correlations_df.collect(),
        [
            ("constant", "even", 172, None),
            ("even", "is_late_delivery", 172, None),
            ("even", "reversed", 172, -1.0),
        ],
    )
    assert (
        pairwise_correlations(df, ["constant", "reversed"]).first().correlation is None
    )
    assert dict(compute_odds_ratios(df).collect())["constant"] == 1


def test_approx_quantiles_are_within_rank_error(spark, any_source):
    estimates = profiles.approx_numeric_quantiles(spark, any_source).collect()
    assert len(estimates) == 5 * len(get_definition_rows(any_source, "numeric_profile"))
    for row in estimates:
        values = list(
            map(
                float, read_non_null_values(any_source, row.table_name, row.column_name)
            )
        )
        assert row.value_count == len(values)
        assert_within_rank_error(row.estimate, values, row.percent / 100, 0.005)


def test_approx_quantiles_sort_nan_highest(spark):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 5 = 0, DOUBLE('NaN'), id) AS value"
    )
    estimates = [
        row.estimate for row in quantile_estimates(df, [1, 40, 99], 0.005).collect()
    ]
    assert estimates == pytest.approx([1_250, 50_000, NAN], abs=625, nan_ok=True)


def test_approx_caps_report_clipped_item_counts(spark, any_source):
    items = get_definition_rows(any_source, "clean_order_items")
    estimates = approx_price_caps(spark, any_source).collect()
    assert [row.column_name for row in estimates] == ["price", "freight_value"]
    for row in estimates:
        values = [item[row.column_name] for item in items]
        assert_within_rank_error(row.cap_estimate, values, 0.99, 0.001)
        assert row.item_count == len(values)
        assert row.clipped_items == sum(value > row.cap_estimate for value in values)


def test_approx_distinct_counts_are_within_tolerance(spark, any_source):
    estimates = profiles.approx_distinct_profile(spark, any_source).collect()
    assert len(estimates) == len(get_definition_rows(any_source, "source_columns"))
    for row in estimates:
        values = read_non_null_values(any_source, row.table_name, row.column_name)
        assert (
            row.value_count
            == len(values)
            >= row.distinct_estimate
            >= min(1, len(values))
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_heavy_keys_reports_all_heavy_hitters(spark, any_source):
    heavy_hitters = profiles.approx_heavy_keys(spark, any_source).collect()
    for table, columns in profiles.JOIN_COLUMNS.items():
        for column in columns:
            trimmed = [
                value.strip(" ")
                for value in read_non_null_values(any_source, table, column)
            ]
            column_hitters = [
                row
                for row in heavy_hitters
                if (row.table_name, row.column_name) == (table, column)
            ]
            assert_heavy_hitters_listed(column_hitters, list(filter(None, trimmed)))


def test_heavy_hitters_are_found_when_sketch_exceeds_capacity(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id % 260 = 1 THEN 'too light' "
        "ELSE CAST(id AS STRING) END AS key"
    )
    heavy_hitters = find_heavy_hitters(df, 0.005, 0.001).collect()
    assert [row.key_value for row in heavy_hitters] == ["just heavy"]
    assert_heavy_hitters_listed(heavy_hitters, [row.key for row in df.collect()])

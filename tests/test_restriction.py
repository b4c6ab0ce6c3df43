"""Test filtering by a key set that is too large to broadcast."""

from __future__ import annotations

import pytest

from duecourse.operators.joins import filter_by_keys
from tests.comparison import assert_same_rows
from tests.plans import count_shuffled_rows


@pytest.mark.usefixtures("as_if_large")
def test_filter_by_keys_shuffles_only_matching_rows(spark):
    source_df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS value")
    keys_df = spark.range(10).selectExpr("int(nullif(id, 0)) AS key")
    filtered_df = filter_by_keys(source_df, keys_df)
    assert_same_rows(filtered_df.collect(), [(i or None, i) for i in range(10)])
    assert count_shuffled_rows(filtered_df) < 50

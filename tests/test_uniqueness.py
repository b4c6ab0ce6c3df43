"""Test the key uniqueness check on tables too large to broadcast."""

from __future__ import annotations

import pytest

from duecourse.errors import IntegrityError
from duecourse.operators import integrity


@pytest.mark.usefixtures("as_if_large")
def test_only_keys_with_duplicate_hashes_are_compared(spark, monkeypatch):
    compared_row_counts = []
    original_key_sizes = integrity.key_sizes

    def key_sizes_spy(df, keys):
        key_counts_df = original_key_sizes(df, keys)
        if "key" in key_counts_df.columns:
            compared_row_counts.append(df.count())
        return key_counts_df

    monkeypatch.setattr(integrity, "key_sizes", key_sizes_spy)
    df = spark.range(2001).selectExpr("string(id % 2000) AS key")
    with pytest.raises(IntegrityError, match="'key': '0', 'row_count': 2"):
        integrity.require_unique(df, ["key"])
    assert compared_row_counts == [2]

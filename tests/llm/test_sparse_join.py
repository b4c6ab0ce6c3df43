"""Tests that the pre-filtered join matches a regular join and shuffles few unmatched rows."""

from __future__ import annotations

import pytest

from duecourse.llm import sparse_join
from duecourse.llm.sparse_join import join_sparse
from tests.comparison import assert_same_rows
from tests.plans import count_shuffled_rows


@pytest.fixture
def rows(spark):
    return spark.range(5000).selectExpr("nullif(id, 7) AS doc_id", "-id AS text")


@pytest.fixture
def findings(spark):
    return spark.range(0, 6000, 50).selectExpr("id AS doc_id", "id + 1 AS finding")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_avoids_shuffling_most_unmatched_rows(rows, findings, how):
    joined_df = join_sparse(rows, findings, how)
    assert_same_rows(joined_df.collect(), rows.join(findings, "doc_id", how).collect())
    assert count_shuffled_rows(joined_df) < 700


@pytest.mark.parametrize("words", [1, 4])
def test_matches_regular_join_when_filter_is_saturated_or_skipped(
    rows, findings, monkeypatch, words
):
    monkeypatch.setattr(sparse_join, "MAX_FILTER_WORDS", words)
    expected = rows.join(findings, "doc_id", "left").collect()
    assert_same_rows(join_sparse(rows, findings, "left").collect(), expected)


def test_rejects_mismatched_join_key_types(rows, findings):
    with pytest.raises(ValueError, match="types of doc_id"):
        join_sparse(rows, findings.selectExpr("INT(doc_id) AS doc_id"))

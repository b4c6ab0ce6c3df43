"""Test that exact deduplication matches grouping by text, regardless of batching or hash function."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from duecourse.llm.exact_dedup import (
    digest_documents,
    find_exact_duplicates,
    ingest_batch,
)
from duecourse.llm.fuse_filter import FuseFilter
from duecourse.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from duecourse.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    with_edge_case_rows,
)

LONG_TEXT = generate_text(1, 100_000)
ROWS = with_edge_case_rows(
    [
        "a b",
        "ab",
        " a\vb",
        "a\n\rb",
        "a\xa0b",
        "A b",
        LONG_TEXT,
        LONG_TEXT + "\n",
        LONG_TEXT + ".",
    ]
    + ["very common"] * 60
    + [generate_text(seed % 40, 5) for seed in range(60)]
)


def run_reference_sql(documents: pa.Table) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", documents)
        .sql(EXACT_DUPLICATES_SQL)
        .fetchall()
    )


def assert_grouped_by_text(actual) -> None:
    documents = pa.table(
        {
            "doc_id": list(get_texts_by_id(ROWS)),
            "text": list(get_texts_by_id(ROWS).values()),
        }
    )
    assert_same_rows(
        actual.drop("digest").collect(),
        [row[:4] for row in run_reference_sql(documents)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    actual = find_exact_duplicates(
        make_documents(spark, ROWS), batches=3, bucket_keys=4
    )
    assert_grouped_by_text(actual)
    keep_ids = dict(actual.where("doc_id < 9").select("doc_id", "keep_id").collect())
    assert keep_ids == {0: 2, 1: 2, 2: 2, 3: 2, 4: 4, 5: 5, 6: 7, 7: 7, 8: 8}


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    def one_bit_hash(content):
        return (length(content) % 2).cast("string").cast("binary")

    assert_grouped_by_text(
        find_exact_duplicates(make_documents(spark, ROWS), digest=one_bit_hash)
    )


def test_batch_is_deduplicated_against_snapshots_without_modifying_them(spark, folder):
    def make_batch(*rows: tuple):
        return materialize(digest_documents(make_documents(spark, rows)))

    _, first_snapshot = ingest_batch(
        make_batch((1, "old"), (2, "other")), [], folder / "first"
    )
    second_batch = make_batch(
        (3, "o l d"), (4, "new"), (5, "new"), *[(n, str(n)) for n in range(10, 500)]
    )
    assert 1 <= first_snapshot.screen(second_batch).count() < 15
    duplicates, second_snapshot = ingest_batch(
        second_batch, [first_snapshot], folder / "second"
    )
    assert dict(duplicates.collect()) == {3: 1, 5: 4}
    assert (first_snapshot.entries().count(), second_snapshot.entries().count()) == (
        2,
        491,
    )


@pytest.mark.parametrize("size", [0, 1, 2, 50, 50_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert (
        fuse_filter.may_contain(keys[:size]).all()
        and fuse_filter.may_contain(keys[size:]).mean() < 0.005
    )
    assert len(fuse_filter.slots) <= 1.25 * size + 100


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_exact_duplicates_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql(pq.read_table(f"{sample}/documents.parquet"))
    assert_same_rows(exact_duplicates(spark, sample).collect(), expected)

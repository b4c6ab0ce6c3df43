"""Test that the LSH forest finds the same links and clusters as brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from duecourse.llm import lsh_forest
from duecourse.llm.lsh_forest import ForestConfig, cluster_similar_documents
from duecourse.llm.queries import near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    with_edge_case_rows,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        if words := re.findall(r"[^\x20\x09-\x0D]+", text):
            shingles[doc_id] = {
                " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    link_counts = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts.update([left_id, right_id])
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [(n, min(clusters[n]), link_counts[n], n == min(clusters[n])) for n in texts]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def assert_matches_brute_force(
    spark, rows, config: ForestConfig = ForestConfig()
) -> dict:
    actual = cluster_similar_documents(make_documents(spark, rows), config).collect()
    assert_same_rows(actual, brute_force_clusters(get_texts_by_id(rows)))
    return {row.doc_id: (row.class_id, row.n_links) for row in actual}


def test_handles_threshold_boundary_transitive_links_duplicates_and_short_texts(spark):
    # Adjacent texts with 100, 80 and 64 shingles are exactly at the Jaccard threshold; 79 vs. 100 is just below.
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(1, 68),
        generate_text(2, 104),
        generate_text(2, 83),
    ]
    texts += [
        "two words",
        " two\twords\n",
        generate_text(3, 50_000),
        apply_random_edits(generate_text(3, 50_000), 1, 500),
    ]
    actual = assert_matches_brute_force(spark, with_edge_case_rows(texts))
    expected = [(0, 1), (0, 2), (0, 1), (3, 0), (4, 0), (5, 1), (5, 1), (7, 1), (7, 1)]
    assert list(map(actual.get, range(9))) == expected


@pytest.mark.usefixtures("as_if_large")
def test_splitting_large_groups_into_blocks_preserves_all_links(spark):
    base_text = generate_text(1, 150)
    texts = [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(90)
    ] + [base_text] * 30
    texts += [generate_text(seed, 60) for seed in range(2, 40)] + texts[:5]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), ForestConfig(block_documents=12)
    )


def test_clique_links_are_counted_without_pairwise_comparison(spark, monkeypatch):
    assignment_counts = []
    original_descend = lsh_forest._descend

    def count_assignments(assignments, *args):
        assignment_counts.append(assignments.count())
        return original_descend(assignments, *args)

    monkeypatch.setattr(lsh_forest, "_descend", count_assignments)
    rows = [(doc_id, f"{generate_text(1, 200)} visit{doc_id}") for doc_id in range(300)]
    assert set(
        assert_matches_brute_force(
            spark, rows, ForestConfig(block_documents=20)
        ).values()
    ) == {(0, 299)}
    # An all-pairs comparison would assign each document to 15 block pairs.
    assert assignment_counts[0] < 3 * len(rows)


def test_prefix_depth_decreases_to_meet_target_recall_for_low_similarity_links():
    config = ForestConfig(target_recall=0.999)
    assert config.depth_needed({0.99: 1000}, searched=8) == 8
    assert config.depth_needed({0.8: 1000}, searched=8) == config.floor < 8
    with pytest.raises(ValueError, match="cannot reach"):
        ForestConfig(trees=2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_null_texts(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_near_duplicates_query_matches_brute_force(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(documents["doc_id"], documents["text"])))
    assert_same_rows(near_duplicates(spark, sample).collect(), expected)

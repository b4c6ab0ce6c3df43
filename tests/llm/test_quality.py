"""Tests that quality metrics are exact and the score detects low-quality text in unseen data."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from duecourse.llm.corpus import read_table
from duecourse.llm.quality import (
    LikelihoodRatio,
    fit_likelihood_ratio,
    score_documents,
    filter_by_quality,
)
from duecourse.llm.queries import quality_scores, trusted_ids
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, generate_text, with_edge_case_rows


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 2), "x"),
    ]
    texts += [
        "a a a",
        "a a a a",
        "#*$ %&|<>\n \n \nx\nx\nx\r\nx",
        generate_text(4, 60_000, 60),
    ]
    rows = with_edge_case_rows(texts)
    corpus_df = make_documents(spark, rows)
    model = fit_likelihood_ratio(corpus_df, make_documents(spark, []))
    expected = [(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    assert_same_rows(
        score_documents(corpus_df, model).collect(),
        [(*row, not row[-1], 0.0) for row in expected],
    )
    filtered_df = filter_by_quality(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {1, 2}


def test_trigram_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: lit(0).cast("long"))
    texts = [generate_text(seed, 300, 12) for seed in range(5)]
    scored_df = score_documents(
        make_documents(spark, list(enumerate(texts))), LikelihoodRatio((0.0,))
    )
    assert [row[1:7] for row in scored_df.sort("doc_id").collect()] == list(
        map(brute_force, texts)
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    corpus_df = make_documents(spark, [(1, "a b"), (2, "a !!")])
    model = fit_likelihood_ratio(
        corpus_df, corpus_df.where("doc_id = 1"), 1000, prior_per_bucket=0.003
    )
    # With three trusted n-grams and a total prior of three, the trusted-to-corpus frequency ratio
    # is 1 for "a", 1.5 for "b" and "a b", and 0.5 for "!!" and "a !!".
    scores = dict(score_documents(corpus_df, model).select("doc_id", "score").collect())
    assert scores == pytest.approx({1: 2 / 3 * math.log(1.5), 2: 2 / 3 * math.log(0.5)})


def test_score_rejects_junk_that_passes_base_rules(spark):
    # Synthetic junk: distinct numbers separated by symbols.
    junk_texts = [
        " ".join(f"{seed}{n} $$ {n}% ||" for n in range(20)) for seed in range(40)
    ]
    corpus_df = make_documents(
        spark,
        list(
            enumerate(
                [generate_text(seed, 300, 50) for seed in range(160)] + junk_texts
            )
        ),
    )
    model = fit_likelihood_ratio(corpus_df, corpus_df.where("doc_id < 80"))
    scored_rows = score_documents(corpus_df, model).collect()
    assert all(
        not row.base_failed and row.kept == (row.doc_id < 160) for row in scored_rows
    )


def get_rejected_ids(corpus_df, trusted_df) -> set[int]:
    scored_rows = score_documents(
        corpus_df, fit_likelihood_ratio(corpus_df, trusted_df)
    ).collect()
    assert not any(row.base_failed for row in scored_rows)
    return {row.doc_id for row in scored_rows if not row.kept}


def test_rejects_junk_that_is_rare_in_corpus(spark):
    # Synthetic junk: its vocabulary does not overlap with the clean texts.
    junk_texts = [
        generate_text(seed, 300, 100).replace("w", "junk") for seed in range(10)
    ]
    corpus_df = make_documents(
        spark,
        list(enumerate(junk_texts + [generate_text(n, 300, 200) for n in range(1990)])),
    )
    assert get_rejected_ids(corpus_df, corpus_df.where("doc_id >= 1000")) == set(
        range(10)
    )


def test_keeps_heavily_duplicated_clean_text(spark):
    texts = [generate_text(seed, 300, 200) for seed in range(400)] + [
        generate_text(400, 300, 200)
    ] * 200
    corpus_df = make_documents(spark, list(enumerate(texts)))
    assert get_rejected_ids(corpus_df, corpus_df.where("doc_id < 200")) == set()


def test_keeps_clean_text_with_rare_words(spark):
    corpus_df = make_documents(
        spark, [(seed, generate_text(seed, 200, 50_000)) for seed in range(300)]
    )
    assert get_rejected_ids(corpus_df, corpus_df.where("doc_id < 150")) == set()


@pytest.mark.usefixtures("any_size")
def test_duplicates_count_once_and_are_trusted_if_any_copy_is_trusted(spark):
    unique_df = make_documents(spark, [(1, "a b"), (2, "a !!")])
    duplicated_df = unique_df.union(
        make_documents(spark, [(0, "a b"), (1, "a b"), (None, "a !!"), (3, "a !!")])
    )
    trusted_df = unique_df.where("doc_id = 1")
    assert fit_likelihood_ratio(duplicated_df, trusted_df) == fit_likelihood_ratio(
        unique_df, trusted_df
    )


def test_predictions_agree_with_held_out_labels(spark, sample):
    corpus_df = read_table(spark, sample, "documents")
    is_held_out = xxhash64("doc_id") % 2 == 0
    model = fit_likelihood_ratio(
        corpus_df, trusted_ids(spark, sample).where(~is_held_out)
    )
    labels_df = read_table(spark, sample, "labels").where(is_held_out)
    scored_rows = score_documents(corpus_df, model).join(labels_df, "doc_id").collect()
    assert (
        np.mean(
            [row.kept for row in scored_rows if row.quality and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for row in scored_rows if not row.quality]) < 0.2


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert score_documents(empty_df, fit_likelihood_ratio(empty_df, empty_df)).isEmpty()


def test_scoring_uses_no_python_udfs_or_shuffles(spark, small_sample):
    plan = (
        quality_scores(spark, small_sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_query_plan_stays_small_with_large_model(spark):
    scored_df = score_documents(
        make_documents(spark, [(1, "a b")]), LikelihoodRatio((0.25,) * 100_000)
    )
    assert scored_df.first().score == 0.25
    assert len(scored_df._jdf.queryExecution().toString()) < 100_000

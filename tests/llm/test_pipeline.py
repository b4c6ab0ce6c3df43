"""Tests that each pipeline stage drops or edits the expected documents and preserves clean ones."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duecourse.llm.queries import WORD_TOKENIZER
from duecourse.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    table,
    with_edge_case_rows,
)

PASSAGE = generate_text(9, 60)
CLEAN = generate_text(1, 80)
COPIED = generate_text(2, 80)
EDITED = generate_text(3, 200)
LONG = generate_text(4, 30_000)
TEXTS = [
    CLEAN,
    COPIED,
    COPIED + "\n",
    EDITED,
    EDITED + " postscript",
    f"{generate_text(5, 70)}.{PASSAGE}.",
    f"{PASSAGE},{generate_text(6, 70)}",
    PASSAGE,
    "spam and eggs " * 30,
    LONG,
]
ROWS = with_edge_case_rows(TEXTS)
BLANKS_BUT_THE_LONGEST = [10, 11, 12]
REPEATS_ITSELF = [8, 19]
EXPECTED_DEDUPLICATED_TEXTS = {
    5: f"{generate_text(5, 70)}..",
    6: f",{generate_text(6, 70)}",
}


@pytest.fixture(scope="module")
def source_with(spark, tmp_path_factory):
    def write_corpus(rows) -> str:
        source_dir = tmp_path_factory.mktemp("corpus")
        labels_df = table(
            spark, "doc_id long, quality int", [(0, 1), (9, 1), (8, 0), (1, None)]
        )
        labels_df.write.parquet(str(source_dir / "labels.parquet"))
        make_documents(spark, rows).write.parquet(str(source_dir / "documents.parquet"))
        return str(source_dir)

    return write_corpus


@pytest.mark.parametrize(
    "stage, dropped, changed",
    [
        ("quality_rules", [8, *range(10, 20)], {}),
        ("exact_dedup", [1, *BLANKS_BUT_THE_LONGEST], {}),
        ("jaccard_join", [2, 4], {}),
        (
            "suffix_dedup",
            [1, 2, 3, 7, *REPEATS_ITSELF],
            {4: " postscript", **EXPECTED_DEDUPLICATED_TEXTS},
        ),
    ],
)
def test_stage_in_isolation(spark, source_with, stage, dropped, changed):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, make_documents(spark, ROWS), source_with([])
    )
    assert result_df.dtypes == make_documents(spark, []).dtypes[:5]
    rows = result_df.collect()
    expected = {
        doc_id: text
        for doc_id, text in (get_texts_by_id(ROWS) | changed).items()
        if doc_id not in dropped
    }
    assert sorted((row.doc_id, row.text or "") for row in rows) == sorted(
        expected.items()
    )
    assert all(
        row.n_chars == (len(row.text) if row.doc_id in changed else None)
        for row in rows
    )


def test_pipeline_packs_documents_that_pass_all_stages(spark, source_with):
    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for piece in corpus_pipeline.run(spark, source_with(ROWS)).sort("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in {
            0: CLEAN,
            2: COPIED,
            3: EDITED,
            9: LONG,
            **EXPECTED_DEDUPLICATED_TEXTS,
        }.items()
    }


def test_empty_input(spark, source_with):
    assert corpus_pipeline.run(spark, source_with([])).isEmpty()

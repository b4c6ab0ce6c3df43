"""Tests that token files round-trip exactly, preserve order and support selective reads."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from duecourse.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from duecourse.llm.token_files import TokenFileLayout, TokenFiles
from duecourse.llm.tokenizing import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    with_edge_case_rows,
)
from tests.plans import iter_executed_nodes

TOKENIZER_FILE = tokenizer_path(BYTE_TOKENIZER)


def concatenate_documents(texts: dict[int, str]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    rows = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        rows.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return rows


@pytest.mark.usefixtures("as_if_large")
def test_documents_round_trip_with_corpus_offsets(spark, folder):
    rows = with_edge_case_rows(
        [generate_text(1, 50_000), *[generate_text(seed, 20) for seed in range(30)]]
    )
    token_files = TokenFiles(folder)
    expected = concatenate_documents(get_texts_by_id(rows))
    token_files.write(make_documents(spark, rows[::-1]), TOKENIZER_FILE, 0)
    assert_same_rows(token_files.read().collect(), expected)
    first_position = expected[8][1] - 1
    last_position = expected[20][1]
    assert_same_rows(
        token_files.read_positions(first_position, last_position).collect(),
        expected[7:21],
    )
    assert token_files.read_positions(10**9, 10**10).isEmpty()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_point_lookup_reads_single_parquet_page(spark, folder, encoding, stored_as):
    token_files = TokenFiles(folder)
    rows = [(seed, generate_text(seed, 60, 50)) for seed in range(3000)]
    token_files.write(
        make_documents(spark, rows),
        TOKENIZER_FILE,
        0,
        TokenFileLayout(encoding, 64 << 10, page_rows=20),
    )
    (file,) = Path(folder.uri, "tokens").glob("*.parquet")
    footer = pq.read_metadata(file)
    doc_id_column = footer.row_group(0).column(0)
    token_ids_column = footer.row_group(0).column(3)
    assert footer.num_row_groups > 1 and stored_as in token_ids_column.encodings
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index
    assert pq.read_table(file)["doc_id"].to_pylist() == list(range(3000))

    filtered_df = token_files.read().where("doc_id = 1500")
    assert len(filtered_df.collect()) == 1
    scans = [
        node
        for node in iter_executed_nodes(filtered_df)
        if node.nodeName().startswith("Scan")
    ]
    assert max(scan.metrics().apply("numOutputRows").value() for scan in scans) <= 20


def test_writes_empty_input_and_rejects_overwrite(spark, folder):
    token_files = TokenFiles(folder)
    token_files.write(make_documents(spark, []), TOKENIZER_FILE, 0)
    assert token_files.read().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(make_documents(spark, [(1, "late")]), TOKENIZER_FILE, 0)


def test_round_trip_job_returns_token_checksums(spark, small_sample):
    documents = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    expected = concatenate_documents(dict(zip(documents["doc_id"], documents["text"])))
    assert_same_rows(
        token_file_round_trip(spark, small_sample).collect(),
        [
            (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
            for *metadata, token_ids in expected
        ],
    )

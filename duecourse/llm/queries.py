"""Queries that run each operator on a full source table and return a compact, verifiable result.

Large outputs (token ids, archives, texts) are reported as digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    lower,
    sha2,
    size,
    transform,
)

from duecourse.llm.bpe import encode_and_decode
from duecourse.llm.capture_index import build_index
from duecourse.llm.chat_template import ChatTemplate
from duecourse.llm.corpus import read_table
from duecourse.llm.exact_dedup import find_exact_duplicates
from duecourse.llm.lsh_forest import cluster_similar_documents
from duecourse.llm.packing import pack_documents
from duecourse.llm.quality import fit_likelihood_ratio, score_documents
from duecourse.llm.reply_trees import select_best_paths, turns_to_trees
from duecourse.llm.site_templates import extract_main_text, find_templates
from duecourse.llm.suffix_dedup import remove_spans, find_repeated_spans
from duecourse.llm.tasks import Batches, Columns, map_batches
from duecourse.llm.token_files import TokenFiles
from duecourse.llm.tokenizing import tokenizer_path
from duecourse.llm.warc import read_archives, write_archives
from duecourse.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 0

#: DuckDB SQL equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(content) AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and token id and text digests."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return encode_and_decode(
        read_table(spark, source, "documents"), tokenizer_file
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def balanced_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per piece."""
    return packed_pieces(read_table(spark, source, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        documents, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def warc_capture_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and build an index with one row per page."""
    archive_dir = resolve_output_folder(spark, output) / "archives"
    write_archives(read_table(spark, source, "pages"), archive_dir)
    index = build_index(read_archives(archive_dir))
    leading_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*leading_columns, *index.drop(*leading_columns).columns)


def main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    pages = read_table(spark, source, "pages")
    return extract_main_text(pages, find_templates(pages))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, source, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 200-byte spans.

    Returns the amount removed from each document and a digest of the remaining content.
    """
    documents = read_table(spark, source, "documents")
    deduplicated = remove_spans(documents, find_repeated_spans(documents))
    return deduplicated.withColumn("kept_sha256", sha2("kept", 256)).drop(
        "kept", "text"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics, likelihood-ratio score and filter result."""
    documents = read_table(spark, source, "documents")
    return score_documents(
        documents, fit_likelihood_ratio(documents, trusted_ids(spark, source))
    )


def trusted_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of documents marked as high quality in the ``labels`` table."""
    return (
        read_table(spark, source, "labels").where(col("quality") == 1).select("doc_id")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses five-word shingles and a similarity threshold of 0.8.
    """
    return cluster_similar_documents(read_table(spark, source, "documents"))


def token_file_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            offsets = batch["ids"].offsets.to_pylist()
            yield *batch.columns[:-1], [
                zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])
            ]

    token_files = TokenFiles(resolve_output_folder(spark, output) / "token_files")
    documents = read_table(spark, source, "documents")
    token_files.write(
        documents, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), TOKEN_FILE_END_ID
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(token_files.read(), compute_checksums, schema)


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    formatted = template.format_paths(select_best_paths(turns_to_trees(conversations)))
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        template.parse_turns(col("formatted")).alias("turns"),
        template.text_under_loss(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

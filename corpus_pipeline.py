"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema; extra input columns are ignored. Rows with a null
``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and empty input yields empty
output. Nulls in ``lang``, ``source`` and ``n_chars`` pass through; null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from duecourse.llm.corpus import deduplicate_by_id, read_table, stored_step
from duecourse.llm.exact_dedup import find_exact_duplicates
from duecourse.llm.lsh_forest import cluster_similar_documents
from duecourse.llm.quality import fit_likelihood_ratio, filter_by_quality
from duecourse.llm.queries import packed_pieces, trusted_ids
from duecourse.llm.sparse_join import join_sparse
from duecourse.llm.suffix_dedup import remove_spans, find_repeated_spans
from duecourse.sources.workspace import drop_scratch_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted set."""
    docs = _documents(docs)
    return filter_by_quality(
        docs, fit_likelihood_ratio(docs, trusted_ids(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    docs = _documents(docs)
    return _filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (similarity >= 0.8)."""
    docs = _documents(docs)
    return _filter_kept_documents(docs, cluster_similar_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified documents. All other documents pass through unchanged.
    """
    docs = _documents(docs)
    cleaned = remove_spans(
        docs, find_repeated_spans(docs), carry=["lang", "source", "n_chars"]
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining = cleaned.where(is_unchanged | col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return one row per chunk, with token ids and packed position."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and deleted once the next
    stage completes.
    """
    docs = raw = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = stored_step(spark, stage, spark, docs, sf_dir)
        if previous is not raw:
            drop_scratch_table(previous)
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), *DOCUMENT_COLUMNS[1:])
    )


def _filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return join_sparse(
        docs, dedup_results.where(~col("kept")).select("doc_id"), "left_anti"
    )

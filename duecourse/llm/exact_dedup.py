"""Exact deduplication of batches against immutable snapshots, prefiltered by binary fuse filters.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is first
deduplicated by digest. Its distinct digests are then probed against the filters of earlier
snapshots (9 bits per known text), and only the positives are joined to the snapshot entries. New
digests are written as the next snapshot. A digest match is only a duplicate candidate: all
candidates are compared byte for byte before any of them is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    pmod,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from duecourse.llm.corpus import select_id_and_text, deduplicate_by_id, stored_step
from duecourse.llm.fuse_filter import FuseFilter
from duecourse.llm.sparse_join import join_sparse
from duecourse.llm.tasks import Batches, Columns, group_bounds, map_batches, map_groups
from duecourse.operators.reshape import union_all
from duecourse.sources.files import ClusterPath
from duecourse.sources.workspace import materialize, create_scratch_folder

WHITESPACE = " \t\n\v\f\r"
#: Target number of keys per filter, which bounds how many one task builds or probes at a time.
KEYS_PER_BUCKET = 50_000

_ENTRY_SCHEMA = "digest binary, original_id long"
_FILTER_SCHEMA = "bucket long, seed int, segment_length int, slots binary"


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace to normalize text for comparison."""
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as 32 bytes. This is the default digest."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class Snapshot:
    """An immutable index of the texts first seen in one batch.

    ``entries`` stores each text's digest and the id of a document with that text. ``filters``
    stores one fuse filter per bucket of digests.
    """

    folder: ClusterPath

    @classmethod
    def write(
        cls, entries: DataFrame, folder: ClusterPath, bucket_keys: int
    ) -> Snapshot:
        """Write distinct (``digest``, ``original_id``) rows. Fails if the snapshot exists."""

        def build_filter(bucket: pa.Table) -> Iterator[Columns]:
            fuse_filter = FuseFilter.build(bucket["key"].to_numpy())
            yield [
                [value]
                for value in (bucket["bucket"][0].as_py(), *astuple(fuse_filter))
            ]

        snapshot = cls(folder)
        entries.select("digest", "original_id").write.parquet((folder / "entries").uri)
        num_buckets = 1 + snapshot.entries().count() // bucket_keys
        keys = _assign_buckets(snapshot.entries(), num_buckets).select("bucket", "key")
        map_groups(keys, "bucket", build_filter, _FILTER_SCHEMA).write.parquet(
            (folder / "filters").uri
        )
        (folder / "buckets").create_text(str(num_buckets))
        return snapshot

    def entries(self) -> DataFrame:
        """Read the snapshot's (``digest``, ``original_id``) rows."""
        return self.folder.spark.read.schema(_ENTRY_SCHEMA).parquet(
            (self.folder / "entries").uri
        )

    def screen(
        self, digests: DataFrame, bucket_keys: int = KEYS_PER_BUCKET
    ) -> DataFrame:
        """Return the digests of a materialized DataFrame that may be in the snapshot.

        Each filter is sorted just before the digests of its bucket, so they can be probed in one
        streaming pass. Filters are replicated when the batch is much larger than the snapshot.
        """
        num_buckets = int((self.folder / "buckets").read_text())
        num_replicas = 1 + digests.count() // (num_buckets * bucket_keys)
        filters = self.folder.spark.read.schema(_FILTER_SCHEMA).parquet(
            (self.folder / "filters").uri
        )
        replica_buckets = sequence(
            "bucket", lit(num_buckets * num_replicas - 1), lit(num_buckets)
        )
        combined = _assign_buckets(
            digests.select("digest"), num_buckets * num_replicas
        ).unionByName(
            filters.withColumn("bucket", explode(replica_buckets)),
            allowMissingColumns=True,
        )
        ordered = combined.repartition("bucket").sortWithinPartitions(
            "bucket", isnull("slots")
        )
        return map_batches(ordered, _probe, "digest binary")


def digest_documents(
    documents: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return each ``doc_id`` and the ``digest`` of its text with whitespace removed."""
    digest_col = digest(remove_whitespace(col("text"))).alias("digest")
    return select_id_and_text(documents).select("doc_id", digest_col)


def ingest_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot],
    folder: ClusterPath,
    bucket_keys: int = KEYS_PER_BUCKET,
) -> tuple[DataFrame, Snapshot]:
    """Match a batch against earlier snapshots and write its new digests to ``folder``.

    ``batch`` holds materialized :func:`digest_documents` rows. Returns the duplicate candidates and
    the new snapshot. A candidate (``doc_id``, ``original_id``) has the same digest as a document in
    a snapshot or, failing that, as a document with a smaller id in the same batch.
    """
    distinct_digests = materialize(
        batch.groupBy("digest").agg(F.min("doc_id").alias("original_id"))
    )
    matches = [
        snapshot.entries().join(
            materialize(snapshot.screen(distinct_digests, bucket_keys)), "digest"
        )
        for snapshot in snapshots
    ]
    existing = materialize(union_all(matches)) if matches else distinct_digests.limit(0)
    snapshot = Snapshot.write(
        distinct_digests.join(existing, "digest", "left_anti"), folder, bucket_keys
    )
    candidates = batch.join(existing.unionByName(snapshot.entries()), "digest")
    candidates = candidates.where(col("doc_id") != col("original_id"))
    return materialize(candidates.select("doc_id", "original_id")), snapshot


def verify_duplicate_candidates(
    candidates: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compare candidates and their originals byte for byte. All must be present in ``documents``.

    Returns each of them with the ``keep_id`` and ``group_size`` of its verified duplicate group.
    """
    originals = candidates.select(
        col("original_id").alias("doc_id"), "original_id"
    ).distinct()
    contents = materialize(
        join_sparse(
            select_id_and_text(documents), candidates.unionByName(originals)
        ).select(
            "doc_id",
            "original_id",
            length("text").alias("n_chars"),
            remove_whitespace(col("text")).alias("content"),
        )
    )
    group_keys = ["original_id", "content"]
    keep_id = F.min(struct(-col("n_chars"), "doc_id"))["doc_id"].alias("keep_id")
    groups = materialize(
        contents.groupBy(group_keys).agg(keep_id, count("*").alias("group_size"))
    )
    return contents.join(groups, group_keys).select("doc_id", "keep_id", "group_size")


def find_exact_duplicates(
    documents: DataFrame,
    batches: int = 2,
    bucket_keys: int = KEYS_PER_BUCKET,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    The corpus is ingested in ``batches`` batches; their number does not affect the result. Each
    duplicate group keeps the text with the most code points, breaking ties by smallest id. Null,
    empty and blank texts are duplicates of each other. Rows without an id are dropped, and the rest
    are deduplicated by id.
    """
    spark = documents.sparkSession

    def deduplicate() -> DataFrame:
        texts = deduplicate_by_id(select_id_and_text(documents))
        digests = materialize(digest_documents(texts, digest))
        candidates, snapshots = [], []
        for batch_index in range(batches):
            batch = digests.where(pmod(xxhash64("doc_id"), lit(batches)) == batch_index)
            batch_candidates, snapshot = ingest_batch(
                batch, snapshots, create_scratch_folder(spark), bucket_keys
            )
            candidates.append(batch_candidates)
            snapshots.append(snapshot)
        keep_id = coalesce("keep_id", "doc_id")
        return digests.join(
            verify_duplicate_candidates(union_all(candidates), texts), "doc_id", "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
            "digest",
        )

    return stored_step(spark, deduplicate)


def _assign_buckets(digests: DataFrame, num_buckets: int) -> DataFrame:
    key = xxhash64("digest")
    return digests.withColumns({"key": key, "bucket": pmod(key, lit(num_buckets))})


def _probe(batches: Batches) -> Iterator[Columns]:
    current_bucket, current_filter = None, None
    for batch in batches:
        bounds = group_bounds(batch, ["bucket"])
        for start, end in zip(bounds, bounds[1:]):
            first_row = batch.slice(start, 1).to_pylist()[0]
            if first_row["slots"] is not None:
                current_filter = FuseFilter(
                    first_row["seed"], first_row["segment_length"], first_row["slots"]
                )
                current_bucket = first_row["bucket"]
                start = start + 1
            if first_row["bucket"] == current_bucket:
                probe_rows = batch.slice(start, end - start)
                keys = np.asarray(probe_rows["key"], np.int64)
                yield [probe_rows["digest"].filter(current_filter.may_contain(keys))]

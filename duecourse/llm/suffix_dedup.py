"""Exact substring deduplication using a distributed, LCP-aware merge sort of suffixes.

A byte is removed if it lies in a window (200 bytes by default) that also occurs elsewhere in the
corpus. The result is exact: hashes only prune candidates, and every match is verified on the bytes.

1. Only suffixes that start at an anchor (:mod:`suffix_anchors`) are sorted, and only if their
   leading bytes occur more than once. These candidates are found by counting anchor hashes.
2. Each task sorts its suffixes into one front-coded run per bucket, and the runs are shuffled.
   Suffixes are bucketed by their leading bytes, so all potential matches are merged together.
3. A loser tree merges each bucket's runs without comparing known prefixes again. The resulting
   longest common prefixes (LCPs), extended backwards, are the repeated spans (:mod:`suffix_runs`).

Duplicates within a task are resolved map-side, and only one copy is shuffled. A hot anchor, one too
frequent for a single task, is expanded into its windows, which are bucketed by their full contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, octet_length, when
from xxhash import xxh3_64_intdigest

from duecourse.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    null_to_empty,
    stored_step,
)
from duecourse.llm.loser_tree import merge_strings
from duecourse.llm.sparse_join import join_sparse
from duecourse.llm.suffix_anchors import Anchors, anchor_length, find_anchors
from duecourse.llm.suffix_runs import (
    Span,
    Suffix,
    decode_run,
    encode_run,
    repeated_spans,
    merge_spans,
    whole_span,
)
from duecourse.llm.tasks import (
    Batches,
    Columns,
    flatten_bytes,
    chunked,
    map_batches,
    map_groups,
    split_batches_by_bytes,
)
from duecourse.session import get_shuffle_partitions
from duecourse.sources.workspace import materialize, materialize_step

#: Target average number of suffixes per bucket, and the most that one anchor may add to a bucket.
SUFFIXES_PER_BUCKET = 100_000

_SPAN_SCHEMA = "doc_id long, start long, end long"
_SLICE_BYTES = 2 << 20
_SUFFIXES_PER_SORT = 100_000
_SPANS_PER_BATCH = 200_000


def find_repeated_spans(
    documents: DataFrame,
    window: int = 200,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return the sorted, maximal repeated UTF-8 byte ``spans`` of each ``doc_id`` that has any.

    All occurrences are reported, including the first, and they may overlap or share a document.
    Null texts and texts shorter than the window have no spans. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    spark = documents.sparkSession

    def merge_bucket(runs: pa.Table) -> Iterator[Columns]:
        sorted_entries = merge_strings(
            [decode_run(run) for run in runs["run"].to_pylist()]
        )
        spans = repeated_spans(sorted_entries, window, anchor_length(window))
        for chunk in chunked(spans, _SPANS_PER_BATCH):
            yield zip(*merge_spans(chunk))

    def sort_and_merge() -> DataFrame:
        texts = deduplicate_by_id(select_id_and_text(documents)).where(
            octet_length("text") >= window
        )
        candidates = materialize_step(
            spark, _shared_anchors, texts, window, suffixes_per_bucket
        )
        total_suffixes = candidates.agg(F.sum("suffixes")).first()[0] or 0
        sorter = _RunSorter(
            window,
            max(total_suffixes // suffixes_per_bucket, get_shuffle_partitions(spark)),
        )
        schema = f"bucket int, run binary, {_SPAN_SCHEMA}"
        map_output = materialize(
            map_batches(join_sparse(texts, candidates), sorter, schema)
        )
        runs = map_output.where(col("run").isNotNull()).select("bucket", "run")
        map_side_spans = map_output.where(col("doc_id").isNotNull()).select(
            "doc_id", "start", "end"
        )
        spans = map_groups(runs, "bucket", merge_bucket, _SPAN_SCHEMA).unionByName(
            map_side_spans
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(array("start", "end")).alias("spans")
        )
        return map_batches(
            spans_by_doc,
            _merge_span_batches,
            "doc_id long, spans array<struct<start long, end long>>",
        )

    return stored_step(spark, sort_and_merge)


def remove_spans(
    documents: DataFrame, spans_by_doc: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove the given byte spans from each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``text``, followed by
    the passthrough columns named in ``carry``. ``kept`` holds the remaining bytes. ``text`` is
    their decoded form, omitting any character split by a span boundary. A null text becomes empty.
    Null and duplicate ids are handled as in :func:`find_repeated_spans`.
    """

    def remove_from_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            contents = batch["text"].cast(pa.binary()).to_pylist()
            results = map(_remove_byte_spans, contents, batch["spans"].to_pylist())
            yield batch["doc_id"], *zip(*results), *(batch[name] for name in carry)

    texts = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), null_to_empty("text"), *carry)
    )
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, text string"
    schema += "".join(
        f", `{name}` {dtype}" for name, dtype in texts.dtypes if name in carry
    )
    return map_batches(
        join_sparse(texts, spans_by_doc, "left"), remove_from_batches, schema
    )


def _shared_anchors(texts: DataFrame, window: int, limit: int) -> DataFrame:
    """Return each document's anchor hashes that occur more than once in the corpus.

    Hot hashes, with more than ``limit`` occurrences, go in ``crowded`` and the rest in ``shared``.
    ``suffixes`` is an upper bound on the number of suffixes the document contributes to the sort.
    """

    def count_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            anchors = find_anchors(*flatten_bytes(batch["text"]), window)
            columns = {
                "doc_id": batch["doc_id"].take(anchors.row),
                "hash": anchors.fingerprint,
            }
            grouped = pa.table(columns).group_by(list(columns), use_threads=False)
            for counts in grouped.aggregate([([], "count_all")]).to_batches():
                yield counts["doc_id"], counts["hash"], counts["count_all"]

    anchor_counts = materialize(
        map_batches(texts, count_anchors, "doc_id long, hash long, own long")
    )
    totals = (
        anchor_counts.groupBy("hash")
        .agg(F.sum("own").alias("total"))
        .where(col("total") > 1)
    )
    is_hot = col("total") > limit
    return (
        anchor_counts.join(materialize(totals), "hash")
        .groupBy("doc_id")
        .agg(
            collect_list(when(~is_hot, col("hash"))).alias("shared"),
            collect_list(when(is_hot, col("hash"))).alias("crowded"),
            F.sum(col("own") * when(is_hot, window).otherwise(1)).alias("suffixes"),
        )
    )


@dataclass(frozen=True)
class _RunSorter:
    """Map-side sorter. Each output row holds a bucket's sorted run or a locally resolved span."""

    window: int
    buckets: int

    def __call__(self, batches: Batches) -> Iterator[Columns]:
        suffixes = chain.from_iterable(
            map(self._suffixes, split_batches_by_bytes(batches, _SLICE_BYTES))
        )
        for chunk in chunked(suffixes, _SUFFIXES_PER_SORT):
            regular_suffixes = yield from _deduplicate_suffixes(
                suffix for is_hot, suffix in chunk if not is_hot
            )
            yield from self._runs(regular_suffixes, anchor_length(self.window))
            hot_suffixes = yield from _deduplicate_suffixes(
                suffix for is_hot, suffix in chunk if is_hot
            )
            for windows in chunked(self._each_window(hot_suffixes), _SUFFIXES_PER_SORT):
                distinct_windows = yield from _deduplicate_suffixes(windows)
                yield from self._runs(distinct_windows, self.window)

    def _suffixes(self, batch: pa.RecordBatch) -> Iterator[tuple[bool, Suffix]]:
        data, offsets = flatten_bytes(batch["text"])
        anchors = find_anchors(data, offsets, self.window)
        text = data.tobytes()
        doc_ids = batch["doc_id"].to_pylist()
        starts = offsets.tolist()
        for is_hot, hashes in ((False, batch["shared"]), (True, batch["crowded"])):
            candidates = anchors.where(
                np.isin(anchors.fingerprint, hashes.flatten().to_numpy())
            )
            for row, position, first, last in _iter_anchor_rows(candidates):
                after = text[position : last + self.window]
                before = text[first:position][::-1]
                yield is_hot, (after, before, doc_ids[row], position - starts[row])

    def _each_window(self, suffixes: list[Suffix]) -> Iterator[Suffix]:
        for after, before, doc_id, position in suffixes:
            text = before[::-1] + after
            base_offset = position - len(before)
            for start in range(len(text) - self.window + 1):
                yield text[
                    start : start + self.window
                ], b"", doc_id, base_offset + start

    def _runs(self, suffixes: list[Suffix], key_bytes: int) -> Iterator[Columns]:
        by_bucket = defaultdict(list)
        for suffix in suffixes:
            by_bucket[xxh3_64_intdigest(suffix[0][:key_bytes]) % self.buckets].append(
                suffix
            )
        if by_bucket:
            nulls = [None] * len(by_bucket)
            yield list(by_bucket), list(map(encode_run, by_bucket.values())), *[
                nulls
            ] * 3


def _iter_anchor_rows(anchors: Anchors) -> Iterator[tuple[int, int, int, int]]:
    for start in range(0, len(anchors.row), _SUFFIXES_PER_SORT):
        chunk = anchors.where(slice(start, start + _SUFFIXES_PER_SORT))
        yield from zip(*(column.tolist() for column in chunk[:4]))


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix],
) -> Generator[Columns, None, list[Suffix]]:
    """Yield the spans of duplicate suffixes and return the distinct suffixes.

    Suffixes are duplicates if their bytes match both before and after the anchor.
    """
    distinct: dict[tuple[bytes, bytes], Suffix] = {}
    spans: set[Span] = set()
    for suffix in suffixes:
        if (first := distinct.setdefault(suffix[:2], suffix)) is not suffix:
            spans.update((whole_span(first), whole_span(suffix)))
    if merged := merge_spans(spans):
        yield *[[None] * len(merged)] * 2, *zip(*merged)
    return list(distinct.values())


def _merge_span_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        merged = [
            [span[1:] for span in merge_spans((0, *bounds) for bounds in spans.as_py())]
            for spans in batch["spans"]
        ]
        yield batch["doc_id"], merged


def _remove_byte_spans(
    content: bytes, spans: list[dict] | None
) -> tuple[int, int, int, bytes, str]:
    bounds = [
        0,
        *(bound for span in spans or () for bound in span.values()),
        len(content),
    ]
    segments = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    remaining = b"".join(segments)
    text = "".join(segment.decode(errors="ignore") for segment in segments)
    return (
        len(content),
        len(content) - len(remaining),
        len(segments) - 1,
        remaining,
        text,
    )

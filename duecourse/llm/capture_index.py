"""A globally sorted index of web captures, built with an external merge sort.

Each task sorts its captures into runs by URL key and time, then range-partitions them on sampled
boundaries. The runs for each range are shuffled to one task, where a loser tree merges them into a
shard. Boundaries use the full sort key, so a URL with many captures can span several shards.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from duecourse.llm.loser_tree import merge_runs
from duecourse.llm.tasks import Batches, Columns, chunked, map_batches, map_groups
from duecourse.llm.warc import CAPTURE_SCHEMA
from duecourse.sources.workspace import materialize

#: These limits cap the number of shard boundaries and samples, and therefore driver memory use.
MAX_SHARDS = 100_000
SAMPLES_PER_SHARD = 20

_ENTRY_SCHEMA = f"url_key string, {CAPTURE_SCHEMA}"
_CAPTURE_COLUMNS = [column.split()[0] for column in CAPTURE_SCHEMA.split(",")]
_ROWS_PER_RUN = 100_000
_ROWS_PER_BATCH = 1000
_DEFAULT_PORTS = {"http": 80, "https": 443}


def build_index(captures: DataFrame, shard_rows: int = 20_000) -> DataFrame:
    """Return the captures with their ``url_key``, ``shard`` and ``position`` within the shard.

    Ordering by shard and position sorts captures by URL key, then time, then ``page_id``.
    """
    captures = materialize(captures.select(_CAPTURE_COLUMNS))
    boundaries = _compute_shard_boundaries(captures, shard_rows)

    def sort_runs(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for run in chunked(rows, _ROWS_PER_RUN):
            entries = sorted(((url_key(row[0]), *row) for row in run), key=_sort_key)
            for shard, group in groupby(
                entries, lambda row: bisect_right(boundaries, _sort_key(row))
            ):
                yield [shard], [list(group)]

    def merge_shard(runs: pa.Table) -> Iterator[Columns]:
        shard = runs["shard"][0].as_py()
        merged = merge_runs(
            [_iter_keyed_entries(run.values) for run in runs["entries"]]
        )
        numbered = (
            (shard, position, *entry) for position, (_, entry) in enumerate(merged)
        )
        for rows in chunked(numbered, _ROWS_PER_BATCH):
            yield zip(*rows)

    runs = map_batches(
        captures, sort_runs, f"shard int, entries array<struct<{_ENTRY_SCHEMA}>>"
    )
    return map_groups(
        runs, "shard", merge_shard, f"shard int, position long, {_ENTRY_SCHEMA}"
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures of a URL, oldest first. On a stored index, other shards are skipped."""
    return index.where(col("url_key") == url_key(url)).orderBy("shard", "position")


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, so a site's pages and equivalent URLs sort together.

    ``https://www.Example.org:443/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. URLs that
    cannot be parsed or have no host are only lowercased.
    """
    url = url.lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    host_key = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        host_key += f":{port}"
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host_key}){parts.path or '/'}{query}"


def _sort_key(entry: tuple) -> tuple[str, str, int]:
    key, _, captured_at, page_id = entry[:4]
    return key, captured_at, page_id


def _compute_shard_boundaries(
    captures: DataFrame, shard_rows: int
) -> list[tuple[str, str, int]]:
    """Sample boundary keys for evenly sized shards. They affect balance but not sort order."""
    row_count = captures.count()
    n_shards = min(-(-row_count // shard_rows), MAX_SHARDS)
    if n_shards <= 1:
        return []
    stride = max(1, row_count // (n_shards * SAMPLES_PER_SHARD))
    sample = captures.where(pmod(xxhash64("page_id"), lit(stride)) == 0)
    rows = sample.select("url", "captured_at", "page_id").limit(
        2 * n_shards * SAMPLES_PER_SHARD
    )
    keys = sorted(
        (url_key(url), time, page_id) for url, time, page_id in rows.collect()
    )
    return (
        [keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)]
        if keys
        else []
    )


def _iter_keyed_entries(run: pa.StructArray) -> Iterator[tuple[tuple, tuple]]:
    """Yield (sort key, entry) pairs from a run, converting to Python values in small batches."""
    for start in range(0, len(run), _ROWS_PER_BATCH):
        columns = run.slice(start, _ROWS_PER_BATCH).flatten()
        for entry in zip(*(column.to_pylist() for column in columns)):
            yield _sort_key(entry), entry

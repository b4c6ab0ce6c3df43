"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecourse.sources.files import ScratchFolder
from duecourse.sources.workspace import get_shared_folder

Batches = Iterator[pa.RecordBatch]
#: One list, NumPy array or Arrow array per output column.
Columns = Sequence

_shipped_to: set[str] = set()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's batches. It must yield columns in ``schema`` order."""
    _ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by an integer key and apply ``work`` to each group. Callers must bound group sizes."""

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for table in rebatch_by_group(batches, [key]):
            bounds = group_bounds(table, [key])
            for start, end in zip(bounds, bounds[1:]):
                yield from work(table.slice(start, end - start))

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by integer keys so that no group is split across tables."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        last_group_start = group_bounds(table, keys)[-2]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending is not None:
        yield pending


def group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a sorted table, followed by the table's length."""
    key_columns = [table[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose total size is at most ``max_size``, given cumulative item sizes.

    An oversized item gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_batches_by_bytes(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in ``column``, or with a single row."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            flatten_bytes(batch[column])[1], max_bytes
        ):
            yield batch.slice(start, end - start)


def chunked(items: Iterable, size: int) -> Iterator[list]:
    """Yield successive lists of at most ``size`` items."""
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array; the inverse of :func:`flatten_bytes`.

    Offsets are measured in elements of ``data``, regardless of its dtype.
    """
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, then the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    zip_path = (
        ScratchFolder(get_shared_folder(spark))
        / f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.create(zip_buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _shipped_to.add(context.applicationId)

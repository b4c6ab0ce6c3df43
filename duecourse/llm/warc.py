"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, so a reader can seek to any record's offset. Payloads are
deduplicated: one page stores the payload, and its duplicates are revisit records that refer to it.
Tasks write through Arrow file systems (a shared mount, HDFS or an object store). A file is moved to
its final name only once complete, and task retries are idempotent, writing byte-identical files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_format,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from duecourse.errors import StorageError
from duecourse.llm.corpus import deduplicate_by_id, null_to_empty, stored_step
from duecourse.llm.sparse_join import join_sparse
from duecourse.llm.tasks import (
    Batches,
    Columns,
    chunked,
    map_batches,
    split_batches_by_bytes,
)
from duecourse.session import get_shuffle_partitions
from duecourse.sources.files import ClusterPath
from duecourse.sources.workspace import materialize

CAPTURE_SCHEMA = (
    "url string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, file string, offset long, length long"
)
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_ID = "<urn:x-page:{}>"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 16 << 10
_SLICE_BYTES = 4 << 20
_CAPTURES_PER_BATCH = 10_000


class Record(NamedTuple):
    """A WARC record: its header fields and a content block holding an HTTP message."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Record:
        """Parse one uncompressed record. Fails if its length does not match ``Content-Length``."""
        header, _, body = raw.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise StorageError(
                f"The record {fields.get('WARC-Record-ID')} is malformed"
            )
        return cls(fields, body[:length])

    def to_bytes(self) -> bytes:
        """Serialize the record to uncompressed bytes."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return header.encode() + _BLANK_LINE + self.block + _BLANK_LINE

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message, which is empty for a revisit record."""
        return self.block.partition(_BLANK_LINE)[2]


def write_archives(
    pages: DataFrame,
    folder: ClusterPath,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row, followed by a file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    gets the response record. A null html becomes an empty payload, a null or empty url becomes
    ``about:blank``, and a missing time defaults to the Unix epoch. Rows with a null id are dropped,
    and the rest are deduplicated by id. Fails if the folder is not empty.
    """
    if folder.children():
        raise StorageError(f"Cannot write archives to {folder.uri}, which is not empty")
    target_uri = folder.uri
    timestamp = lit(None).cast("timestamp") if time_column is None else col(time_column)
    utc_timestamp = convert_timezone(None, lit("UTC"), timestamp.cast("timestamp_ntz"))
    date = coalesce(
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(UNKNOWN_TIME)
    )
    columns = [
        col("page_id").cast("long"),
        null_to_empty("url"),
        date.alias("date"),
        null_to_empty("html"),
    ]
    pages = deduplicate_by_id(pages.select(columns), ["page_id"])

    def write_partition(batches: Batches) -> Iterator[Columns]:
        members = (
            zlib.compress(
                _build_page_record(page).to_bytes(), compression_level, _GZIP_WBITS
            )
            for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "html")
            for page in batch.to_pylist()
        )
        for name, size in _write_files(members, target_uri, file_bytes):
            yield [name], [size]

    def write_all() -> DataFrame:
        pages_with_originals = join_sparse(
            pages, _find_revisits(pages, min_revisit_bytes), "left", ["page_id"]
        )
        return map_batches(
            pages_with_originals.sortWithinPartitions("page_id"),
            write_partition,
            "file string, bytes long",
        )

    stored_step(folder.spark, write_all).write.parquet((folder / "_files").uri)


def read_archives(folder: ClusterPath) -> DataFrame:
    """Stream the files in the manifest and return one ``CAPTURE_SCHEMA`` row per record.

    A response's digest is recomputed from its payload and must match the declared digest. A revisit
    reports the digest and HTTP content length of the omitted payload.
    """
    spark, source_uri = folder.spark, folder.uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        file_names = (name for batch in batches for name in batch["file"].to_pylist())
        captures = (
            capture
            for name in file_names
            for capture in _read_captures(source_uri, name)
        )
        for rows in chunked(captures, _CAPTURES_PER_BATCH):
            yield zip(*rows)

    manifest = spark.read.schema("file string").parquet((folder / "_files").uri)
    num_partitions = max(1, min(manifest.count(), get_shuffle_partitions(spark)))
    return map_batches(
        manifest.repartition(num_partitions), read_partition, CAPTURE_SCHEMA
    )


def read_payloads(captures: DataFrame, folder: ClusterPath) -> DataFrame:
    """Read each response in ``captures`` by offset and return its ``page_id`` and ``html``."""
    source_uri = folder.uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(source_uri)
        for batch in batches:
            for location in batch.to_pylist():
                with fs.open_input_file(f"{path}/{location['file']}") as stream:
                    member = stream.read_at(location["length"], location["offset"])
                yield [location["page_id"]], [
                    Record.parse(zlib.decompress(member, _GZIP_WBITS)).payload
                ]

    responses = captures.where(col("record_type") == "response")
    locations = responses.select("page_id", "file", "offset", "length")
    return map_batches(locations, read_partition, "page_id long, html string")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``, without shuffling payloads."""
    page = struct("page_id", "url", "date").alias("page")
    candidates = pages.where(octet_length("html") >= min_bytes)
    digests = materialize(
        candidates.select(unhex(sha2("html", 256)).alias("digest"), page)
    )
    groups = digests.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    duplicates = digests.join(materialize(groups.where(col("n") > 1)), "digest")
    revisits = duplicates.where(col("page.page_id") != col("original.page_id"))
    return revisits.select("page.page_id", "original")


def _build_page_record(page: dict) -> Record:
    payload = page["html"].encode()
    original = page["original"]
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _RECORD_ID.format(page["page_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _RECORD_ID.format(original["page_id"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return Record(fields | revisit_fields, http_header)


def _target_uri(url: str) -> str:
    return _NOT_IN_URI.sub(lambda match: quote(match[0]), url) or UNKNOWN_URL


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_files(
    members: Iterator[bytes], folder: str, target_bytes: int
) -> Iterator[tuple[str, int]]:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    for file_index, first_member in zip(count(), members):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            size = stream.write(first_member)
            while size < target_bytes and (member := next(members, None)):
                size += stream.write(member)
        fs.move(temp_path, f"{path}/{name}")
        yield name, size


def _read_captures(folder: str, name: str) -> Iterator[tuple]:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
        for offset, length, raw in _iter_gzip_members(stream):
            yield *_extract_capture_fields(Record.parse(raw)), name, offset, length


def _extract_capture_fields(record: Record) -> tuple:
    fields = record.fields
    digest = fields["WARC-Payload-Digest"]
    refers_to = fields.get("WARC-Refers-To")
    if refers_to:
        size = int(re.search(rb"\r\nContent-Length: (\d+)", record.block)[1])
    elif _digest(payload := record.payload) == digest:
        size = len(payload)
    else:
        raise StorageError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return (
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
        _parse_page_id(fields["WARC-Record-ID"]),
        fields["WARC-Type"],
        _parse_page_id(refers_to) if refers_to else None,
        digest.removeprefix("sha1:"),
        size,
    )


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rstrip(">").rpartition(":")[2])


def _iter_gzip_members(
    stream: BinaryIO | pa.NativeFile,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed contents of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise StorageError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length

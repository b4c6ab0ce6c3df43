"""Token ids stored as Parquet list columns, laid out for selective reads.

``tokens/`` holds one file per shard, range-partitioned by ascending ``doc_id``. Row groups and
pages are small and every page is in the page index, so a ``doc_id`` filter skips irrelevant pages,
and column pruning skips all token data unless ``ids`` is selected. ``shards/`` is written last and
has one row per shard, with the shard's global token offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from duecourse.llm.corpus import STEP_SETTINGS, select_id_and_text, deduplicate_by_id
from duecourse.llm.tasks import Batches, Columns, map_batches
from duecourse.llm.tokenizing import BroadcastTokenizer
from duecourse.session import temporary_settings
from duecourse.sources.files import ClusterPath

_DOCUMENT_SCHEMA = "doc_id long, shard_offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet sizing and encoding options. Increasing metadata columns are always delta-encoded."""

    id_encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self):
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by dictionary or delta, not {self.id_encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer. Version 2 pages default to delta encoding."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A folder of tokenized documents."""

    folder: ClusterPath

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Write each document's token ids followed by ``eos_id``. Fails if tokens already exist.

        A null or empty text produces only ``eos_id``, and long texts are not split. Rows with a
        null id are dropped, and the rest are deduplicated by id.
        """
        spark = self.folder.spark
        tokenizer = BroadcastTokenizer.load(spark, tokenizer_file)

        def tokenize(batches: Batches) -> Iterator[Columns]:
            shard_offset = 0
            for batch, tokens in tokenizer.encode(batches):
                tokens = tokens.ended_with(eos_id)
                starts = shard_offset + tokens.offsets[:-1]
                yield batch["doc_id"], starts, np.diff(
                    tokens.offsets
                ), tokens.as_lists()
                shard_offset += len(tokens.ids)

        # Sort before tokenizing: texts are smaller than ids, and range sampling costs a pass.
        partitioned = deduplicate_by_id(
            select_id_and_text(documents)
        ).repartitionByRange("doc_id")
        tokens = map_batches(
            partitioned.sortWithinPartitions("doc_id"), tokenize, _DOCUMENT_SCHEMA
        )
        with temporary_settings(spark, STEP_SETTINGS):
            writer = tokens.withColumn("shard", spark_partition_id()).write
            writer.options(**layout.writer_options()).parquet(
                (self.folder / "tokens").uri
            )
        shard_sizes = (
            self._documents()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            (self.folder / "shards").uri
        )

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        return self._placed(self._documents())

    def read_positions(self, first: int, last: int) -> DataFrame:
        """Like :meth:`read`, for documents overlapping global token offsets ``[first, last]``."""
        overlaps = col("shard_start").between(first - col("shard_tokens") + 1, last)
        min_shard, max_shard = (
            self._shards().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        candidates = self._placed(
            self._documents().where(col("shard").between(min_shard, max_shard))
        )
        return candidates.where(col("start").between(first - col("n_tokens") + 1, last))

    def _placed(self, documents: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("shard_offset")).alias("start")
        # Small enough to broadcast: one row per shuffle partition of the job that wrote the files.
        shards = broadcast(self._shards())
        return documents.join(shards, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _documents(self) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{_DOCUMENT_SCHEMA}, shard int")
        return reader.parquet((self.folder / "tokens").uri)

    def _shards(self) -> DataFrame:
        return self.folder.spark.read.schema(_SHARD_SCHEMA).parquet(
            (self.folder / "shards").uri
        )

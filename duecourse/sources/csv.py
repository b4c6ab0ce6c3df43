"""CSV reading and writing with lossless round trips.

The dialect is RFC 4180 in UTF-8: every file has a header, records end in CRLF, and fields with a
comma, quote or line break are quoted, with embedded quotes doubled. Null is an empty field and an
empty string is ``""``. Timestamps use ``yyyy-MM-dd HH:mm:ss``, followed by six fractional digits
only if the fraction is nonzero.

Records are formatted with column expressions and written as text, because Spark's CSV writer
rewrites the line breaks inside a field when records end in CRLF.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from duecourse.concurrency import run_in_parallel
from duecourse.errors import IntegrityError
from duecourse.functions.names import named
from duecourse.operators.joins import join_dimension
from duecourse.operators.sequences import running_sum, with_running_aggregates
from duecourse.session import get_shuffle_partitions
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import StagedVersion, VersionedDataset
from duecourse.sources.workspace import materialize

LINE_SEPARATOR = "\r\n"

# Part file numbers are padded to five digits, so names only sort correctly up to this many files.
_MAX_ORDERED_FILES = 100_000
# The low 33 bits of ``monotonically_increasing_id`` hold the zero-based row index in a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_csv(
    path: ClusterPath, schema: StructType, line_sep: str = LINE_SEPARATOR
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed record.

    Fields may span lines, so each file is read by one task. Split large tables across many files.
    """
    return path.spark.read.csv(
        path.uri,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        # Empty fields are always null. A unique sentinel prevents "" from also being read as null.
        nullValue=uuid.uuid4().hex,
    )


def write_csv(df: DataFrame, folder: ClusterPath, is_empty: bool | None = None) -> None:
    """Write one CSV file per partition to a new folder, preserving order.

    An empty DataFrame produces a header-only file. Pass ``is_empty``, if known, to avoid a scan.
    """
    header = concat_ws(",", *[_quote_if_needed(lit(name)) for name in df.columns])
    record = concat_ws(",", *map(_format_field, df.schema))
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    lines_df = df.select(concat_ws(LINE_SEPARATOR, when(is_first_row, header), record))
    options = {"lineSep": LINE_SEPARATOR, "maxRecordsPerFile": 0, "compression": "none"}
    if df.isEmpty() if is_empty is None else is_empty:
        lines_df = df.sparkSession.range(0, 1, 1, 1).select(header)
    lines_df.write.options(**options).text(folder.uri)
    stems = [
        name.removesuffix(".txt") for name in folder.children() if name.endswith(".txt")
    ]
    run_in_parallel(
        folder.spark,
        lambda stem: (folder / f"{stem}.txt").rename(folder / f"{stem}.csv"),
        stems,
    )


@dataclass(frozen=True)
class StagedExport:
    """A CSV export with a verified row count. It is not visible to readers until published."""

    draft: StagedVersion
    records: DataFrame
    size: int

    def publish(self, **properties: object) -> DataFrame:
        """Commit the staged files, replacing the previous export, and return their records."""
        self.draft.commit(records=self.size, **properties)
        return self.records


def publish_report(
    df: DataFrame, root: ClusterPath, sort_cols: Sequence[str]
) -> DataFrame:
    """Publish a report as one sorted CSV file, replacing the previous one, and return its rows.

    Intended for results with a few rows per column or rule, which do not grow with data volume.
    """
    df = materialize(df)
    return _stage_export(
        df.coalesce(1).sortWithinPartitions(*sort_cols), root, df.count()
    ).publish()


def export_sorted(
    df: DataFrame, root: ClusterPath, sort_cols: Sequence[str], numbered: bool = False
) -> StagedExport:
    """Stage a stored table as CSV files that are globally sorted when read in file name order.

    The files are read back, and a row count mismatch raises ``IntegrityError``. With ``numbered``,
    the same read adds a 1-based ``position``, ordered by file name and row index within the file.
    """
    if get_shuffle_partitions(df.sparkSession) <= _MAX_ORDERED_FILES:
        sorted_df = df.orderBy(*sort_cols)
    else:
        sorted_df = df.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return _stage_export(sorted_df, root, df.count(), numbered)


def _stage_export(
    df: DataFrame, root: ClusterPath, expected_count: int, numbered: bool = False
) -> StagedExport:
    staged_version = VersionedDataset(root).draft()
    write_csv(df, staged_version.folder, is_empty=expected_count == 0)
    staged_df = read_csv(staged_version.folder, df.schema)
    if numbered:
        position_cols = {
            "_file": col("_metadata.file_name"),
            "_id": monotonically_increasing_id(),
        }
        staged_df = materialize(staged_df.withColumns(position_cols))
    if (actual_count := staged_df.count()) != expected_count:
        raise IntegrityError(
            f"{staged_version.folder.uri} has {actual_count} records, not {expected_count}"
        )
    return StagedExport(
        staged_version,
        _with_row_position(staged_df) if numbered else staged_df,
        expected_count,
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add a global ``position``, sorting only per-file counts to avoid shuffling the records."""
    file_stats_df = df.groupBy("_file").agg(
        F.min("_id").alias("_first"), count("*").alias("_rows")
    )
    file_stats_df = with_running_aggregates(
        file_stats_df, [], ["_file"], {"_earlier": running_sum(col("_rows"))}
    )
    position = (col("_earlier") + col("_id") - col("_first") + 1).alias("position")
    return join_dimension(df, file_stats_df, ["_file"]).select(
        position, *df.drop("_file", "_id").columns
    )


def _format_field(field: StructField) -> Column:
    text = named(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = _quote_if_needed(text)
    elif isinstance(field.dataType, TimestampNTZType):
        dot_position = instr(text, ".")
        text = when(dot_position > 0, rpad(text, dot_position + 6, "0")).otherwise(text)
    return coalesce(text, lit(""))


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)

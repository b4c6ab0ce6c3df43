"""Load the raw tables from CSV dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecourse.concurrency import run_in_parallel
from duecourse.errors import SourceError
from duecourse.operators.profiling import column_fingerprints
from duecourse.operators.reshape import union_with_label
from duecourse.sources.csv import LINE_SEPARATOR, read_csv
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import FEATURE_INPUT_TABLES, SCHEMAS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import resolve_output_folder


def load_dumps(
    spark: SparkSession,
    dumps: str,
    output: str | None = None,
    tables: Sequence[str] = FEATURE_INPUT_TABLES,
    record_end: str = LINE_SEPARATOR,
) -> DataFrame:
    """Load each table from ``<table>.csv`` or a ``<table>`` folder, overwriting any previous load.

    Nothing is cleaned: duplicates, padding and empty strings are kept for the audit. An invalid
    header or a record that violates the schema fails the load and leaves that table unchanged.
    Returns fingerprints of each stored column for reconciliation with the source system.
    """
    dump_folder = ClusterPath(spark, str(dumps))
    output_folder = resolve_output_folder(spark, output)
    dump_paths = {
        entry.removesuffix(".csv"): dump_folder / entry
        for entry in dump_folder.children()
    }
    missing_tables = sorted(set(tables) - set(dump_paths))
    if missing_tables:
        raise SourceError(
            f"Dumps absent from {dump_folder.uri}: {', '.join(missing_tables)}"
        )

    def load_table(name: str) -> DataFrame:
        loaded_df = Table(output_folder / name).replace(
            read_csv(dump_paths[name], SCHEMAS[name], record_end)
        )
        return column_fingerprints(loaded_df)

    return union_with_label(
        "table_name", dict(zip(tables, run_in_parallel(spark, load_table, tables)))
    )

"""Persist the six clean tables so that analysts can query them after the job ends."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duecourse.concurrency import run_in_parallel
from duecourse.operators.profiling import control_totals
from duecourse.operators.reshape import union_with_label
from duecourse.plans.cleaning.tables import VIEW_NAMES, CleanTables, register_temp_views
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset
from duecourse.sources.schemas import ITEMS, PRODUCTS, SCHEMAS
from duecourse.sources.workspace import (
    PARQUET_CODEC,
    resolve_output_folder,
    scratch_scope,
)

OUTPUT_NAME = "clean_tables"


class StoredCleanTables(CleanTables):
    """Clean tables backed by Parquet, with one subfolder named after each table."""

    def __init__(self, folder: ClusterPath):
        super().__init__({})
        self.folder = folder

    @classmethod
    def write(cls, tables: CleanTables, folder: ClusterPath) -> StoredCleanTables:
        """Clean all six tables in parallel and write them to a new folder."""

        def write_table(table: str) -> None:
            table_path = folder / VIEW_NAMES[table]
            tables.settled(table).write.parquet(
                table_path.uri, compression=PARQUET_CODEC
            )

        with scratch_scope():
            run_in_parallel(folder.spark, write_table, VIEW_NAMES)
        return cls(folder)

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.folder.spark.read.schema(SCHEMAS[name])
        return reader.parquet((self.folder / VIEW_NAMES[name]).uri)

    def settled(self, name: str) -> DataFrame:
        """Return the stored table as is, since it is already deduplicated."""
        return self[name]

    def census(self, name: str) -> DataFrame:
        """Return the stored table for hot key detection, since it is already a plain scan."""
        return self[name]

    @cached_property
    def _stored(self) -> list[DataFrame]:
        return [self[ITEMS], self[PRODUCTS]]


def open_clean_tables(spark: SparkSession, output: str) -> StoredCleanTables:
    """Load an output folder's current clean tables and register a temp view named after each."""
    tables = StoredCleanTables(
        get_clean_tables_dataset(ClusterPath(spark, output)).current_folder()
    )
    register_temp_views(tables)
    return tables


def get_clean_tables_dataset(output: ClusterPath) -> VersionedDataset:
    """Return the clean tables dataset. Each version holds all six, so they are updated together."""
    return VersionedDataset(output / OUTPUT_NAME)


def store_clean_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a new version of the six clean tables and return control totals for each column.

    Consumers can use the control totals to verify that their copy of a table is complete.
    """
    folder = resolve_output_folder(spark, output)
    draft = get_clean_tables_dataset(folder).draft()
    StoredCleanTables.write(CleanTables.read(spark, source), draft.folder)
    draft.commit()
    stored_tables = open_clean_tables(spark, folder.uri)
    totals = {
        name: control_totals(stored_tables[table]) for table, name in VIEW_NAMES.items()
    }
    return union_with_label("table_name", totals)

"""Discovery of, and read-only access to, the raw tables in a source folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duecourse.concurrency import run_in_parallel
from duecourse.errors import SourceError
from duecourse.operators.constraints import Constraint
from duecourse.operators.reshape import conform_to_schema
from duecourse.sources.declarations import (
    RAW_PREFIX,
    parse_constraints,
    read_constraints,
)
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import SCHEMAS
from duecourse.sources.tables import Table

CONSTRAINTS_FILE = "constraints.json"


class Source:
    """A folder of raw tables, each named ``raw_<name>`` with an optional ``.parquet`` suffix.

    A table is a Parquet file, a folder of Parquet files, or the output of an ingest job. An
    optional ``constraints.json`` file declares keys. Everything else in the folder is ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = ClusterPath(spark, str(folder))

    @cached_property
    def _locations(self) -> dict[str, ClusterPath]:
        entries = {
            entry.removesuffix(".parquet"): entry for entry in self.folder.children()
        }
        return {
            name: self.folder / entry
            for name, entry in entries.items()
            if name.startswith(RAW_PREFIX) and "." not in name
        }

    def require(self, names: Iterable[str]) -> None:
        """Raise ``SourceError`` if any tables are missing, listing them all in sorted order."""
        missing_tables = sorted(set(names) - set(self._locations))
        if missing_tables:
            raise SourceError(
                f"Tables absent from {self.folder.uri}: {', '.join(missing_tables)}"
            )

    def discover(self) -> dict[str, DataFrame]:
        """Read every raw table with its stored schema. Raise ``SourceError`` if there are none."""
        if not self._locations:
            raise SourceError(f"No {RAW_PREFIX}* tables in {self.folder.uri}")
        return self.as_stored(*self._locations)

    def as_stored(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables with their stored schemas."""
        self.require(names)
        return dict(zip(names, run_in_parallel(self.spark, self._read, names)))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables conformed to their declared schemas, failing on missing columns."""
        raw_tables = self.as_stored(*names)
        missing_columns = sorted(
            f"{name}.{column}"
            for name, df in raw_tables.items()
            for column in set(SCHEMAS[name].names) - set(df.columns)
        )
        if missing_columns:
            raise SourceError(
                f"Columns absent from {self.folder.uri}: {', '.join(missing_columns)}"
            )
        return {
            name: conform_to_schema(df, SCHEMAS[name])
            for name, df in raw_tables.items()
        }

    def table(self, name: str) -> DataFrame:
        """Read one table conformed to its declared schema."""
        return self.tables(name)[name]

    def constraints(self) -> list[Constraint]:
        """Return the distinct constraints from the constraints file and ingested table metadata."""
        path = self.folder / CONSTRAINTS_FILE
        constraints = read_constraints(path) if path.exists() else []
        for table in filter(None, map(self._ingested, self._locations)):
            constraints += parse_constraints(table.properties().get("constraints", []))
        return list(dict.fromkeys(constraints))

    def _read(self, name: str) -> DataFrame:
        table = self._ingested(name)
        return (
            table.read()
            if table
            else self.spark.read.parquet(self._locations[name].uri)
        )

    def _ingested(self, name: str) -> Table | None:
        table = Table(self._locations[name])
        return (
            table
            if not table.root.uri.endswith(".parquet") and table.exists()
            else None
        )

"""Source table metadata (column types and constraints), stored alongside the ingested tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from duecourse.operators.constraints import NOT_NULL, Constraint
from duecourse.sources.files import ClusterPath

RAW_PREFIX = "raw_"


def to_raw_table_name(name: str) -> str:
    """Return a table's ingested name, adding the ``raw_`` prefix unless it is already present."""
    return RAW_PREFIX + name.removeprefix(RAW_PREFIX)


@dataclass(frozen=True)
class DeclaredTable:
    """Table metadata as declared by the source system."""

    name: str
    sql_name: str
    """The quoted identifier used to query the source system."""
    types: Mapping[str, str]
    """Each column's native type in the source system, in column order."""
    constraints: Sequence[Constraint]

    def is_nullable(self, column: str) -> bool:
        """Return whether the column is nullable in the source system."""
        return Constraint(NOT_NULL, self.name, (column,)) not in self.constraints

    def keys_on(self, column: str) -> list[str]:
        """List a column's keys, e.g. ``PRIMARY KEY`` or ``FOREIGN KEY references table.column``."""
        keys = [
            key
            for key in self.constraints
            if column in key.columns and key.kind != NOT_NULL
        ]
        return sorted(
            {" references ".join(filter(None, [key.kind, key.target])) for key in keys}
        )

    def for_copy(self) -> dict[str, Any]:
        """Return properties for the ingested table, with constraints using raw table names."""
        raw_constraints = [
            replace(
                key,
                table=to_raw_table_name(key.table),
                parent=key.parent and to_raw_table_name(key.parent),
            )
            for key in self.constraints
        ]
        return {
            "declared_types": dict(self.types),
            "constraints": list(map(asdict, raw_constraints)),
        }


class Origin(Protocol):
    """A system whose tables can be discovered and ingested into a source folder."""

    spark: SparkSession

    def table_names(self) -> list[str]:
        """Return all table names, lowercased and sorted."""

    def describe(self, name: str) -> DeclaredTable:
        """Return a table's column types and constraints."""

    def count(self, table: DeclaredTable) -> int:
        """Return the table's row count as reported by the source system."""

    def read(self, table: DeclaredTable) -> DataFrame:
        """Read the full table in parallel."""


def parse_constraints(json_objects: Iterable[Mapping[str, Any]]) -> list[Constraint]:
    """Deserialize constraints from JSON objects whose keys match the fields of ``Constraint``."""
    return [
        Constraint(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in fields.items()
            }
        )
        for fields in json_objects
    ]


def read_constraints(path: ClusterPath) -> list[Constraint]:
    """Read constraints from a JSON file."""
    return parse_constraints(json.loads(path.read_text()))


def write_constraints(path: ClusterPath, constraints: Iterable[Constraint]) -> None:
    """Write constraints to a new JSON file, for tables that cannot store them as metadata."""
    path.create_text(json.dumps(list(map(asdict, constraints)), indent=2))

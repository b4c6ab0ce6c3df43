"""A source system backed by a database in a Spark catalog, such as a Hive metastore."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecourse.functions.names import quote_identifier
from duecourse.operators.constraints import NOT_NULL, Constraint
from duecourse.sources.declarations import DeclaredTable


@dataclass(frozen=True)
class Namespace:
    """A database that the session can query, identified as ``database`` or ``catalog.database``."""

    spark: SparkSession
    name: str

    def table_names(self) -> list[str]:
        """Return all table names, lowercased and sorted, excluding temporary views."""
        tables = self.spark.sql("SHOW TABLES IN IDENTIFIER(?)", [self.name]).collect()
        return sorted(
            table.tableName.lower() for table in tables if not table.isTemporary
        )

    def describe(self, name: str) -> DeclaredTable:
        """Return a table's column types and NOT NULL constraints. Spark does not report keys."""
        sql_name = f"{self.name}.{quote_identifier(name)}"
        fields = {
            field.name.lower(): field for field in self.spark.table(sql_name).schema
        }
        types = {
            column: field.dataType.simpleString() for column, field in fields.items()
        }
        non_nullable_cols = [
            column for column, field in fields.items() if not field.nullable
        ]
        constraints = [
            Constraint(NOT_NULL, name, (column,)) for column in non_nullable_cols
        ]
        return DeclaredTable(name, sql_name, types, constraints)

    def count(self, table: DeclaredTable) -> int:
        """Return the table's row count."""
        return self.read(table).count()

    def read(self, table: DeclaredTable) -> DataFrame:
        """Read the full table with lowercased column names."""
        return self.spark.table(table.sql_name).toDF(*table.types)

"""Audits of the raw tables against their expected and declared key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from duecourse.errors import SourceError
from duecourse.functions.text import trim_or_null
from duecourse.operators.constraints import (
    NOT_NULL,
    Constraint,
    ConstraintCounter,
    tally_constraints,
)
from duecourse.operators.integrity import Tables, find_orphan_values
from duecourse.operators.reshape import (
    explode_records,
    conform_to_schema,
    empty_frame,
    labelled,
    union_all,
)
from duecourse.sources.catalog import Source
from duecourse.sources.declarations import read_constraints
from duecourse.sources.files import ClusterPath
from duecourse.sources.schemas import ENTITY_TABLES, FOREIGN_KEYS, EXPECTED_CONSTRAINTS

CONSTRAINT_AUDIT_SCHEMA = (
    "table_name string, kind string, column_names string, target string, "
    "row_count bigint, violating_rows bigint"
)


def get_audit_constraints(source: Source) -> list[Constraint]:
    """Return the key constraints the jobs rely on, plus any others declared by the source."""
    declared_keys = [key for key in source.constraints() if key.kind != NOT_NULL]
    constraints: dict[tuple, Constraint] = {}
    for key in (*EXPECTED_CONSTRAINTS, *declared_keys):
        constraints.setdefault(
            (key.kind, key.table, frozenset(key.columns), key.parent), key
        )
    return list(constraints.values())


def count_key_violations(
    tables: Tables,
    constraints: Sequence[Constraint] = EXPECTED_CONSTRAINTS,
    counter: ConstraintCounter = tally_constraints,
) -> DataFrame:
    """Return one row per key constraint and column, with its kind, target and violation count."""
    counts_df, results = counter(tables, constraints)
    metrics = explode_records(
        {
            "table_name": constraint.table,
            "column_name": list(constraint.columns),
            "kind": constraint.kind,
            "target": lit(constraint.target).cast("string"),
            "violations": result.violations,
        }
        for constraint, result in results.items()
    )
    return counts_df.select(metrics).withColumn("column_name", explode("column_name"))


def audit_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return the table's ``row_count`` and the number of ``violating_rows`` for each constraint."""
    counts_df, results = tally_constraints(tables, constraints)
    metrics = explode_records(
        {
            "table_name": constraint.table,
            "kind": constraint.kind,
            "column_names": ",".join(
                sorted(constraint.columns, key=tables[constraint.table].columns.index)
            ),
            "target": constraint.target,
            "row_count": result.row_count,
            "violating_rows": result.violating_rows,
        }
        for constraint, result in results.items()
    )
    return conform_to_schema(counts_df.select(metrics), CONSTRAINT_AUDIT_SCHEMA)


def find_orphan_keys(foreign_key: Constraint, tables: Tables) -> DataFrame:
    """Return the foreign key values missing from the parent table, with their ``row_count``."""
    return find_orphan_values(
        tables[foreign_key.table], tables[foreign_key.parent], foreign_key.column
    )


def classify_orphan_keys(foreign_key: Constraint, tables: Tables) -> DataFrame:
    """Label each orphan foreign key value with its ``cause``: missing, padding or unknown."""
    trimmed_id = trim_or_null(col(foreign_key.column)).alias("bare_id")
    parent_ids_df = (
        tables[foreign_key.parent]
        .select(trimmed_id)
        .distinct()
        .withColumn("known", lit(True))
    )
    cause = (
        when(col("bare_id").isNull(), "missing")
        .when(col("known"), "padding")
        .otherwise("unknown")
    )
    return (
        find_orphan_keys(foreign_key, tables)
        .select("*", trimmed_id)
        .join(parent_ids_df, "bare_id", "left")
        .select(
            col(foreign_key.column).alias("orphan_value"),
            cause.alias("cause"),
            "row_count",
        )
    )


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each expected or declared primary, unique and foreign key."""
    catalog = Source(spark, source)
    constraints = get_audit_constraints(catalog)
    return count_key_violations(
        _load_constraint_tables(catalog, constraints), constraints
    )


def declared_constraint_audit(
    spark: SparkSession, source: str, declarations: str | None = None
) -> DataFrame:
    """Count the rows that violate each declared key and ``NOT NULL`` constraint.

    Constraints are read from the ``declarations`` JSON file if given, otherwise from the source.
    Nulls violate ``NOT NULL`` and primary keys but satisfy ``UNIQUE`` and foreign keys. Violations
    never fail the job, but a constraint on a missing table or column does.
    """
    catalog = Source(spark, source)
    if declarations is None:
        constraints = catalog.constraints()
    else:
        constraints = read_constraints(ClusterPath(spark, declarations))
    if not constraints:
        return empty_frame(spark, CONSTRAINT_AUDIT_SCHEMA)
    return audit_constraints(_load_constraint_tables(catalog, constraints), constraints)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List every orphan foreign key value with its row count and whether trimming would fix it."""
    tables = Source(spark, source).tables(*ENTITY_TABLES)
    return union_all(
        labelled(
            classify_orphan_keys(key, tables),
            table_name=key.table,
            column_name=key.column,
        )
        for key in FOREIGN_KEYS
    )


def _load_constraint_tables(
    source: Source, constraints: Sequence[Constraint]
) -> Tables:
    required_cols = {
        (constraint.table, column)
        for constraint in constraints
        for column in constraint.columns
    }
    required_cols |= {
        (constraint.parent, column)
        for constraint in constraints
        for column in constraint.parent_columns
    }
    tables = source.as_stored(*{table for table, _ in required_cols})
    missing_cols = [
        f"{table}.{name}"
        for table, name in required_cols
        if name not in tables[table].columns
    ]
    if missing_cols:
        raise SourceError(
            f"Columns absent from {source.folder.uri}: {', '.join(sorted(missing_cols))}"
        )
    return tables

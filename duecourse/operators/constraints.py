"""Validation of key and NOT NULL constraints with one scan per table and a single shuffle.

Every constraint is evaluated from row counts per key value. Each table emits the values of all its
keys in one pass, and a key is counted together with the foreign keys that reference it. Counts are
aggregated map-side, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    trim,
    when,
)
from pyspark.sql.types import DataType

from duecourse.functions.names import named
from duecourse.operators.integrity import Tables, build_duplicate_filter
from duecourse.operators.reshape import explode_records, union_all
from duecourse.sources.workspace import materialize

PRIMARY_KEY = "PRIMARY KEY"
UNIQUE = "UNIQUE"
FOREIGN_KEY = "FOREIGN KEY"
NOT_NULL = "NOT NULL"


@dataclass(frozen=True)
class Constraint:
    """A constraint on one or more columns of a table. Values are compared exactly as stored."""

    kind: str
    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    """For a foreign key, the referenced columns, in the same order as ``columns``."""
    fold_text: bool = False
    """Whether to ignore case and surrounding spaces when comparing values."""

    def __post_init__(self):
        if (
            self.kind not in (PRIMARY_KEY, UNIQUE, FOREIGN_KEY, NOT_NULL)
            or not self.columns
        ):
            raise ValueError(f"Not a constraint: {self}")
        expected = len(self.columns) if self.kind == FOREIGN_KEY else 0
        if len(self.parent_columns) != expected or (self.parent is None) != (
            expected == 0
        ):
            raise ValueError(
                f"Exactly a foreign key names a parent for each column: {self}"
            )

    @classmethod
    def reference(cls, table: str, column: str, parent: str) -> Constraint:
        """Create a foreign key that references the parent column of the same name."""
        return cls(FOREIGN_KEY, table, (column,), parent, (column,))

    @property
    def column(self) -> str:
        """The column name of a single-column constraint."""
        (column_name,) = self.columns
        return column_name

    @property
    def target(self) -> str | None:
        """The foreign key's target, formatted as ``table.column`` or ``table.first,second``."""
        return self.parent and f"{self.parent}.{','.join(self.parent_columns)}"


class ConstraintMetrics(NamedTuple):
    """Aggregate expressions for one constraint, over the counts from :func:`tally_constraints`."""

    row_count: Column
    """The number of rows in the constrained table."""
    violating_rows: Column
    """The number of rows that violate the constraint under SQL rules, counting every duplicate."""
    violations: Column
    """Violations that affect joins: duplicate keys (nulls compare equal), or null or orphan rows."""


ConstraintCounter = Callable[
    [Tables, Iterable[Constraint]],
    tuple[DataFrame, Mapping[Constraint, ConstraintMetrics]],
]
"""A callable that computes constraint metrics with the interface of :func:`tally_constraints`."""


class _ColumnSet(NamedTuple):
    """A set of table columns and the rules for comparing their values."""

    table: str
    columns: tuple[str, ...]
    fold_text: bool
    only_nulls: bool
    """Whether to track only the presence of a null in any column, ignoring the actual values."""

    def values(self) -> list[Column]:
        values = [named(name) for name in self.columns]
        if self.only_nulls:
            return [when(reduce(and_, map(isnotnull, values)), True)]
        return [lower(trim(value)) for value in values] if self.fold_text else values


def tally_constraints(
    tables: Tables, constraints: Iterable[Constraint]
) -> tuple[DataFrame, Mapping[Constraint, ConstraintMetrics]]:
    """Return row counts per key value and the metric aggregates for one or more constraints."""
    column_sets = {
        constraint: _constraint_column_sets(constraint) for constraint in constraints
    }
    # A domain lists a key's own column set first, then the column sets that reference it.
    domains: dict[_ColumnSet, list[_ColumnSet]] = {}
    for column_set, parent_set in column_sets.values():
        members = domains.setdefault(parent_set, [parent_set])
        if column_set not in members:
            members.append(column_set)

    values_df, value_cols = _stack_domain_values(tables, list(domains.values()))
    count_cols = [
        f"rows_{member_id}" for member_id in range(max(map(len, domains.values())))
    ]
    counts_df = values_df.groupBy(values_df.drop("member").columns).agg(
        *[count_if(col("member") == i).alias(name) for i, name in enumerate(count_cols)]
    )

    def build_metrics(constraint: Constraint) -> ConstraintMetrics:
        column_set, parent_set = column_sets[constraint]
        domain_id = list(domains).index(parent_set)
        count_col = count_cols[domains[parent_set].index(column_set)]
        parent_count_col = count_cols[0]
        has_null = (
            "(" + " OR ".join(f"{name} IS NULL" for name in value_cols[domain_id]) + ")"
        )
        # Each key value's contribution to violating_rows and violations.
        duplicate_key_sql = f"IF({count_col} > 1, 1, 0)"
        null_rows_sql = f"IF({has_null}, {count_col}, 0)"
        violating_rows_sql, violations_sql = {
            NOT_NULL: (null_rows_sql, null_rows_sql),
            UNIQUE: (
                f"IF({count_col} > 1 AND NOT {has_null}, {count_col}, 0)",
                duplicate_key_sql,
            ),
            PRIMARY_KEY: (
                f"IF({count_col} > 1 OR {has_null}, {count_col}, 0)",
                duplicate_key_sql,
            ),
            FOREIGN_KEY: (
                f"IF({parent_count_col} = 0 AND NOT {has_null}, {count_col}, 0)",
                f"IF({parent_count_col} = 0 OR {has_null}, {count_col}, 0)",
            ),
        }[constraint.kind]
        sum_template = f"coalesce(sum(IF(domain = {domain_id}, {{}}, 0)), 0)"
        return ConstraintMetrics(
            *[
                expr(sum_template.format(sql))
                for sql in (count_col, violating_rows_sql, violations_sql)
            ]
        )

    return counts_df, {
        constraint: build_metrics(constraint) for constraint in column_sets
    }


def build_shared_counter(
    tables: Tables, constraints: Iterable[Constraint]
) -> ConstraintCounter:
    """Compute constraint metrics eagerly so that several reports on these tables can reuse them.

    For keys that no foreign key references, only candidate violations are shuffled with their values.
    """
    constraints = list(dict.fromkeys(constraints))
    referenced_sets = {
        _constraint_column_sets(key)[1]
        for key in constraints
        if key.kind == FOREIGN_KEY
    }
    aliases = {
        constraint: f"_constraint_{i}" for i, constraint in enumerate(constraints)
    }
    candidate_constraints = {
        key: replace(key, table=aliases[key])
        for key in constraints
        if key.kind in (PRIMARY_KEY, UNIQUE)
        and _constraint_column_sets(key)[0] not in referenced_sets
    }
    candidate_tables = {
        aliases[key]: _find_candidate_violations(tables[key.table], key)
        for key in candidate_constraints
    }
    effective_constraints = [candidate_constraints.get(key, key) for key in constraints]
    counts_df, metrics = tally_constraints(
        {**tables, **candidate_tables}, effective_constraints
    )
    metrics = dict(metrics)
    for key, candidate_constraint in candidate_constraints.items():
        total_row_count = lit(tables[key.table].count())
        metrics[key] = metrics[candidate_constraint]._replace(row_count=total_row_count)
    totals_df = materialize(
        counts_df.agg(*[array(*metrics[key]).alias(aliases[key]) for key in aliases])
    )

    def get_stored_metrics(constraint: Constraint) -> ConstraintMetrics:
        metric_array = col(aliases[constraint])
        return ConstraintMetrics(
            *[F.max(metric_array[i]) for i in range(len(ConstraintMetrics._fields))]
        )

    return lambda _, requested: (
        totals_df,
        {constraint: get_stored_metrics(constraint) for constraint in requested},
    )


def _find_candidate_violations(df: DataFrame, constraint: Constraint) -> DataFrame:
    """Return all rows whose key is duplicated or contains a null, plus a few false positives."""
    key_cols = _constraint_column_sets(constraint)[0].values()
    duplicate_filter = build_duplicate_filter(df, key_cols)
    null_key_df = duplicate_filter.rejected(df, key_cols).where(
        ~reduce(and_, map(isnotnull, key_cols))
    )
    return duplicate_filter.passed(df, key_cols).unionByName(null_key_df)


def _constraint_column_sets(constraint: Constraint) -> tuple[_ColumnSet, _ColumnSet]:
    """Return the constrained and referenced column sets, which are the same without a parent."""
    only_nulls = constraint.kind == NOT_NULL
    column_set = _ColumnSet(
        constraint.table, constraint.columns, constraint.fold_text, only_nulls
    )
    if constraint.parent is None:
        return column_set, column_set
    return column_set, column_set._replace(
        table=constraint.parent, columns=constraint.parent_columns
    )


def _stack_domain_values(
    tables: Tables, domains: Sequence[Sequence[_ColumnSet]]
) -> tuple[DataFrame, list[list[str]]]:
    """Unpivot the values of every column set into rows tagged with ``domain`` and ``member``.

    Also returns each domain's value column names. Domains share value columns of the same type
    to keep rows narrow.
    """
    slot_names: dict[tuple[DataType, int], str] = {}
    value_cols = []
    records_by_table = defaultdict(list)
    for domain_id, members in enumerate(domains):
        member_dfs = [
            tables[column_set.table].select(column_set.values())
            for column_set in members
        ]
        dtypes = [
            field.dataType for field in reduce(DataFrame.union, member_dfs).schema
        ]
        slots = [(dtype, dtypes[:i].count(dtype)) for i, dtype in enumerate(dtypes)]
        value_cols.append(
            [slot_names.setdefault(slot, f"value_{len(slot_names)}") for slot in slots]
        )
        for member_id, column_set in enumerate(members):
            named_values = zip(
                value_cols[-1],
                [
                    value.cast(dtype)
                    for value, dtype in zip(column_set.values(), dtypes)
                ],
            )
            records_by_table[column_set.table].append(
                {"domain": domain_id, "member": member_id, **dict(named_values)}
            )
    null_defaults = {
        name: lit(None).cast(dtype) for (dtype, _), name in slot_names.items()
    }
    unpivoted_dfs = [
        tables[table].select(
            explode_records(null_defaults | record for record in records)
        )
        for table, records in records_by_table.items()
    ]
    return union_all(unpivoted_dfs), value_cols

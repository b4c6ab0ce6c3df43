"""Summary and data quality audit reports for the profiling phase, each published as one CSV file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, count_if, lit

from duecourse.concurrency import run_in_parallel
from duecourse.functions.names import named
from duecourse.functions.text import is_blank
from duecourse.operators.constraints import (
    Constraint,
    ConstraintCounter,
    build_shared_counter,
    tally_constraints,
)
from duecourse.operators.integrity import Tables
from duecourse.operators.reshape import (
    explode_records,
    conform_to_schema,
    labelled,
    labelled_aggregates,
    union_with_label,
    union_all,
)
from duecourse.plans.audit.defects import outlier_rules, value_rules
from duecourse.plans.audit.keys import get_audit_constraints, count_key_violations
from duecourse.plans.audit.outcomes import cohort_aggregates
from duecourse.plans.audit.profiles import profile_numeric_columns
from duecourse.plans.orders import LABEL_COL
from duecourse.sources.catalog import Source
from duecourse.sources.csv import publish_report
from duecourse.sources.schemas import (
    FEATURE_INPUT_TABLES,
    EXPECTED_CONSTRAINTS,
    ITEM_KEY,
    ITEM_FOREIGN_KEYS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from duecourse.sources.workspace import resolve_output_folder, scratch_scope

SUMMARY_SCHEMA = (
    "table_name string, metric string, column_name string, row_count bigint, null_count bigint, "
    "min_value double, max_value double, avg_value double, stddev_value double, median_value double"
)
AUDIT_SCHEMA = (
    "audit_type string, table_name string, column_name string, data_type string, "
    "is_nullable string, count bigint, details string"
)

_AUDIT_LABEL_COLUMNS = (
    "audit_type",
    "column_name",
    "data_type",
    "is_nullable",
    "details",
)

# Fixed description of each audit type. Downstream consumers match on these strings.
AUDIT_DETAILS = {
    "schema": "column inventory",
    "row_count": "baseline before joins",
    "missing": "SQL NULL values",
    "blank_text": "empty or whitespace-only values",
    "defect": "regex, range, lateness, or referential-integrity check",
    "outlier_cap": "records above SQL-computed 99th percentile",
}

# Summary metric names for items with no matching order, product or seller.
ORPHAN_METRICS = {
    "order": "orphan_customer_order",
    "product": "orphan_product",
    "seller": "orphan_seller",
}


def build_summary_report(
    tables: Tables, tally: ConstraintCounter = tally_constraints
) -> DataFrame:
    """Return the distribution of every numeric column, plus target and integrity diagnostics."""
    numeric_profile = profile_numeric_columns(tables).withColumnRenamed(
        "value_count", "row_count"
    )
    cohort = tables[ORDERS].agg(*cohort_aggregates()).toDF("row_count", "avg_value")
    metric_names = {
        key: ORPHAN_METRICS[parent] for parent, key in ITEM_FOREIGN_KEYS.items()
    }
    metric_names[ITEM_KEY] = "duplicate_item_key"
    counts, constraint_stats = tally(tables, metric_names)
    violation_records = explode_records(
        {
            "metric": metric_names[key],
            "column_name": "/".join(key.columns),
            "row_count": violations,
        }
        for key, (_, _, violations) in constraint_stats.items()
    )
    diagnostics = [
        labelled(
            cohort, table_name=ORDERS, metric="target_cohort", column_name=LABEL_COL
        ),
        labelled(counts.select(violation_records), table_name=ITEMS),
    ]
    sections = [
        labelled(numeric_profile, metric="numeric_distribution"),
        labelled(union_all(diagnostics), null_count=0),
    ]
    return conform_to_schema(union_all(sections), SUMMARY_SCHEMA)


def build_audit_report(
    tables: Tables,
    constraints: Sequence[Constraint] = EXPECTED_CONSTRAINTS,
    tally: ConstraintCounter = tally_constraints,
) -> DataFrame:
    """Build an audit log of table schemas, missing values, key and rule violations, and outliers.

    Each table is scanned once for its profile and rules and once for its keys. Item amounts are
    scanned a third time to compute their percentiles.
    """
    rules = defaultdict(
        dict,
        {name: {"defect": table_rules} for name, table_rules in value_rules().items()},
    )
    rules[ITEMS]["outlier_cap"] = outlier_rules(tables[ITEMS])
    profiles = {
        name: _build_table_audit_entries(df, rules[name]) for name, df in tables.items()
    }
    entries = union_all(
        [
            union_with_label("table_name", profiles),
            _build_key_audit_entries(tables, constraints, tally),
        ]
    )
    return conform_to_schema(entries, AUDIT_SCHEMA)


def eda_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tally: ConstraintCounter = tally_constraints,
) -> DataFrame:
    """Profile every numeric source column, add the diagnostics, and publish ``eda_summary``."""
    tables = _load_all_tables(Source(spark, source), ORDERS, ITEMS, PRODUCTS, SELLERS)
    report_path = resolve_output_folder(spark, output) / "eda_summary"
    sort_columns = ["table_name", "metric", "column_name"]
    with scratch_scope():
        return publish_report(
            build_summary_report(tables, tally), report_path, sort_columns
        )


def quality_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tally: ConstraintCounter = tally_constraints,
) -> DataFrame:
    """Audit every source table and publish ``quality_audit``. Violations never fail the job."""
    catalog = Source(spark, source)
    tables = _load_all_tables(catalog, *FEATURE_INPUT_TABLES)
    report_path = resolve_output_folder(spark, output) / "quality_audit"
    sort_columns = ["table_name", "audit_type", "column_name", "details"]
    with scratch_scope():
        return publish_report(
            build_audit_report(tables, get_audit_constraints(catalog), tally),
            report_path,
            sort_columns,
        )


def publish_reports(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Publish the summary and audit reports, computing their shared constraint counts only once."""
    catalog = Source(spark, source)
    tables = _load_all_tables(catalog, *FEATURE_INPUT_TABLES)
    jobs = {"eda_summary": eda_summary, "quality_audit": quality_audit}
    with scratch_scope():
        shared_counter = build_shared_counter(
            tables,
            [*get_audit_constraints(catalog), ITEM_KEY, *ITEM_FOREIGN_KEYS.values()],
        )
        reports = run_in_parallel(
            spark, lambda job: job(spark, source, output, shared_counter), jobs.values()
        )
    return dict(zip(jobs, reports))


def _load_all_tables(source: Source, *required_tables: str) -> Tables:
    tables = source.discover()
    source.require(required_tables)
    return tables


def _build_table_audit_entries(
    df: DataFrame, rules: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Build a table's row count, per-column and per-rule audit entries in a single scan."""
    # Each entry is (audit type, column name, data type, nullability, count expression).
    entries = [("row_count", "*", "bigint", "NO", count("*"))]
    null_literal = lit(None)
    for name, data_type in df.dtypes:
        count_exprs = {
            "schema": null_literal,
            "missing": count_if(named(name).isNull()),
        }
        if data_type == "string":
            count_exprs["blank_text"] = count_if(is_blank(named(name)))
        entries += [
            (audit_type, name, data_type, "YES", expr)
            for audit_type, expr in count_exprs.items()
        ]
    for audit_type, checks in rules.items():
        type_info = ("numeric", "YES") if audit_type == "outlier_cap" else (None, None)
        entries += [
            (audit_type, name, *type_info, count_if(is_violation))
            for name, is_violation in checks.items()
        ]
    labels = [
        dict(zip(_AUDIT_LABEL_COLUMNS, [*entry[:-1], AUDIT_DETAILS[entry[0]]]))
        for entry in entries
    ]
    audit_df = labelled_aggregates(df, labels, count=[entry[-1] for entry in entries])
    return audit_df.where(
        ~col("audit_type").isin("missing", "blank_text") | (col("count") > 0)
    )


def _build_key_audit_entries(
    tables: Tables, constraints: Sequence[Constraint], tally: ConstraintCounter
) -> DataFrame:
    """Build one entry per key column, reusing the item foreign key counts as defect entries."""
    constraint_entry = {
        "audit_type": "constraint",
        "column_name": col("column_name"),
        "is_nullable": "NO",
        "details": concat_ws(" references ", "kind", "target"),
        "applies": True,
    }
    orphan_entry = {
        "audit_type": "defect",
        "column_name": concat(lit("orphan_"), "column_name"),
        "is_nullable": None,
        "details": AUDIT_DETAILS["defect"],
        "applies": (col("table_name") == ITEMS) & col("target").isNotNull(),
    }
    violation_count = col("violations").alias("count")
    return (
        count_key_violations(tables, constraints, tally)
        .select(
            "table_name",
            violation_count,
            explode_records([constraint_entry, orphan_entry]),
        )
        .where("applies")
        .drop("applies")
    )

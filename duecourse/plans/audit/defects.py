"""Data quality rules for raw values, and reports of their violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, trim

from duecourse.functions.text import is_state_code, concat_matching_names
from duecourse.operators.integrity import find_duplicate_keys
from duecourse.operators.joins import add_membership_flags
from duecourse.operators.profiling import count_rule_violations
from duecourse.operators.reshape import union_with_label
from duecourse.plans.audit.keys import count_key_violations, find_orphan_keys
from duecourse.plans.features.caps import AMOUNT_COLUMNS, Caps
from duecourse.plans.orders import is_late
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEM_KEY,
    ITEM_FOREIGN_KEYS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)


def value_rules() -> dict[str, dict[str, Column]]:
    """Return per-table predicates for malformed state codes, negative amounts and late deliveries.

    Nulls do not count as violations.
    """
    return {
        CUSTOMERS: {"customer_state": ~is_state_code(trim("customer_state"))},
        SELLERS: {"seller_state": ~is_state_code(trim("seller_state"))},
        ITEMS: {column: col(column) < 0 for column in AMOUNT_COLUMNS},
        ORDERS: {"delivery_dates": is_late()},
    }


def outlier_rules(raw_items_df: DataFrame) -> dict[str, Column]:
    """Return predicates for prices and freight values above the raw column's 99th percentile."""
    caps = Caps.fit(raw_items_df)
    return {column: caps.clips(column) for column in AMOUNT_COLUMNS}


def defect_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of the eight rules on state codes, amounts, lateness and orphan items."""
    tables = Source(spark, source).tables(ORDERS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS)
    violations = {
        name: count_rule_violations(tables[name], rules)
        for name, rules in value_rules().items()
    }
    orphan_counts_df = count_key_violations(
        tables, list(ITEM_FOREIGN_KEYS.values())
    ).select(
        "table_name",
        concat(lit("orphan_"), "column_name").alias("column_name"),
        "violations",
    )
    return union_with_label("table_name", violations).unionByName(orphan_counts_df)


def outlier_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw prices and freight values above their column's exact 99th percentile."""
    items_df = Source(spark, source).table(ITEMS)
    return count_rule_violations(items_df, outlier_rules(items_df))


def defective_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw item rows that fail the audit, with the failed checks listed in ``defects``."""
    tables = Source(spark, source).tables(ITEMS, ORDERS, PRODUCTS, SELLERS)
    items_df = tables[ITEMS]
    caps = Caps.fit(items_df)
    duplicate_keys_df = find_duplicate_keys(items_df, ITEM_KEY.columns).select(
        *ITEM_KEY.columns
    )
    orphans_by_flag = {
        f"orphan_{parent}": find_orphan_keys(foreign_key, tables).select(
            foreign_key.column
        )
        for parent, foreign_key in ITEM_FOREIGN_KEYS.items()
    }
    defects = concat_matching_names(
        duplicate_key=col("duplicate_key"),
        negative_price=col("price") < 0,
        negative_freight=col("freight_value") < 0,
        price_outlier=caps.clips("price"),
        freight_outlier=caps.clips("freight_value"),
        **{flag: col(flag) for flag in orphans_by_flag},
    )
    return (
        add_membership_flags(
            items_df, {"duplicate_key": duplicate_keys_df, **orphans_by_flag}
        )
        .select(*items_df.columns, defects.alias("defects"))
        .where(col("defects") != "")
    )

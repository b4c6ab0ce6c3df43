"""Data quality checks, coverage reports and profiling for the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from duecourse.functions.amounts import floor_at_zero, null_to_zero
from duecourse.functions.times import period_start
from duecourse.operators.integrity import key_sizes
from duecourse.operators.joins import join_on, join_dimension
from duecourse.operators.profiling import (
    summarize_distributions,
    numeric_columns,
    numeric_value_counts,
    pairwise_correlations,
)
from duecourse.operators.quantiles import quantiles_of_counts, value_counts
from duecourse.operators.reshape import union_with_label, union_all
from duecourse.plans.cleaning.rules import CLEANING_RULES
from duecourse.plans.cleaning.tables import VIEW_NAMES, CleanTables, register_temp_views
from duecourse.plans.features.caps import CAP_QUANTILE, CAP_TYPE, Caps
from duecourse.plans.features.rollups import (
    CATEGORY_COL,
    ITEM_INPUT_TABLES,
    build_enriched_items,
)
from duecourse.plans.features.store import get_or_build_features
from duecourse.plans.orders import (
    LABEL_COL,
    PURCHASED_AT_COL,
    STATUS_COL,
    has_outcome,
    has_status,
)
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from duecourse.sources.workspace import materialize


def count_usable_items(items: DataFrame, tables: CleanTables) -> DataFrame:
    """Count ``usable_items`` (known product and seller) for each order that has clean items."""
    flagged = items.select("order_id", "product_id", "seller_id")
    for table in (PRODUCTS, SELLERS):
        rule = CLEANING_RULES[table]
        dim_keys = (
            rule.keyed(tables.raw[table])
            .select(*rule.key, lit(True).alias(table))
            .distinct()
        )
        flagged = join_dimension(
            flagged, dim_keys, rule.key, "left", census=tables.census(ITEMS)
        )
    usable_count = count_if(col(PRODUCTS) & col(SELLERS))
    return flagged.groupBy("order_id").agg(usable_count.alias("usable_items"))


def validate_feature_build(
    features: DataFrame, items: DataFrame, tables: CleanTables
) -> DataFrame:
    """Validate a feature table and the clean items against the build's acceptance criteria."""
    rule = CLEANING_RULES[ITEMS]
    is_duplicate = col("row_count") > 1
    with_counts = features.join(count_usable_items(items, tables), "order_id", "left")
    checks = {
        "item_keys_before": _count_violations(
            key_sizes(rule.keyed(tables.raw[ITEMS]), rule.key), is_duplicate
        ),
        "item_keys_after": _count_violations(key_sizes(items, rule.key), is_duplicate),
        "one_row_per_order": _count_violations(
            key_sizes(features, ["order_id"]), is_duplicate
        ),
        "labels_complete": _count_violations(
            features, col(LABEL_COL).isNull() | ~col(LABEL_COL).isin(0, 1)
        ),
        "no_item_fan_out": _count_violations(
            with_counts, col("item_count") > null_to_zero(col("usable_items"))
        ),
    }
    return union_with_label("check_name", checks).withColumn(
        "passed", col("violations") == 0
    )


def acceptance_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check a finished build for duplicate item keys, duplicate orders, invalid labels and fan-out.

    Failed checks are reported in the result and do not raise.
    """
    tables = CleanTables.read(spark, source)
    register_temp_views(tables)
    features = get_or_build_features(spark, source, output)
    return validate_feature_build(features, spark.table(VIEW_NAMES[ITEMS]), tables)


def cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Return clean orders excluded from the feature table, with the first matching ``reason``."""
    tables = CleanTables.read(
        spark, source, ORDERS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS
    )
    customers = tables[CUSTOMERS].select("customer_id", lit(True).alias("has_customer"))
    reason = (
        when(~has_status("delivered"), "not_delivered")
        .when(~has_outcome(), "missing_time")
        .when(col("has_customer").isNull(), "no_customer")
        .when(col("usable_items").isNull(), "no_items")
        .when(col("usable_items") == 0, "only_orphan_items")
    )
    return (
        join_dimension(
            tables[ORDERS],
            customers,
            ["customer_id"],
            "left",
            census=tables.census(ORDERS),
        )
        .join(count_usable_items(tables[ITEMS], tables), "order_id", "left")
        .select("order_id", STATUS_COL, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or with no items or payments."""
    tables = CleanTables.read(spark, source, ITEMS, PAYMENTS)
    charge = col("price") + col("freight_value")
    entries = [
        tables[ITEMS].select("order_id", charge.alias("billed")),
        tables[PAYMENTS].select("order_id", col("payment_value").alias("paid")),
    ]
    billed = col("billed")
    paid = col("paid")
    money_type = "decimal(18,2)"
    finding = (
        when(paid.isNull(), "no_payment")
        .when(billed.isNull(), "no_items")
        .when(paid < billed, "underpaid")
        .when(paid > billed, "overpaid")
    )
    return (
        union_all(entries)
        .groupBy("order_id")
        .agg(
            F.sum(billed).cast(money_type).alias("billed"),
            F.sum(paid).cast(money_type).alias("paid"),
        )
        .withColumn(
            "difference", (null_to_zero(paid) - null_to_zero(billed)).cast(money_type)
        )
        .withColumn("finding", finding)
        .where(col("finding").isNotNull())
    )


def cap_impact_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Report the global price cap's impact on each category, alongside the category's own p99."""
    tables = CleanTables.read(spark, source, *ITEM_INPUT_TABLES)
    cap = lit(Caps.fit(tables.stored_items).price).cast(CAP_TYPE)
    price_counts = materialize(
        value_counts(build_enriched_items(tables), ["price"], [CATEGORY_COL])
    )
    price = col("value")
    item_count = col("weight")
    impact = price_counts.groupBy(CATEGORY_COL).agg(
        F.sum(item_count).alias("item_count"),
        null_to_zero(F.sum(when(price > cap, item_count))).alias("clipped_items"),
        F.sum(item_count * price).cast("decimal(22,2)").alias("item_value"),
        F.sum(item_count * floor_at_zero(price - cap))
        .cast("decimal(24,4)")
        .alias("clipped_value"),
    )
    category_caps = quantiles_of_counts(
        price_counts, [CATEGORY_COL], cap=CAP_QUANTILE
    ).select(CATEGORY_COL, col("cap").cast(CAP_TYPE).alias("category_p99"))
    return join_on(impact, category_caps, [CATEGORY_COL], nulls_match=True)


def monthly_feature_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize the distribution of every numeric feature and of the label by purchase month."""
    month = period_start(col(PURCHASED_AT_COL), "month")
    features = get_or_build_features(spark, source, output).withColumn(
        "month_start", month
    )
    counts = numeric_value_counts(features, ["month_start"])
    profile = summarize_distributions(counts, ["month_start", "column_name"])
    return profile.withColumnRenamed("column_name", "feature")


def feature_correlations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute pairwise correlations across all numeric features and the label."""
    features = get_or_build_features(spark, source, output)
    return pairwise_correlations(features, numeric_columns(features))


def _count_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.agg(
        count("*").alias("checked"), count_if(is_violation).alias("violations")
    )

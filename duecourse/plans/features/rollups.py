"""Aggregation of items and payments to one row per order.

The two are aggregated separately and joined afterwards to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    negative,
    row_number,
    struct,
    when,
)

from duecourse.functions.amounts import to_money, to_units
from duecourse.functions.text import bucket_category
from duecourse.operators.joins import join_dimension
from duecourse.operators.skew import find_hot_keys
from duecourse.plans.cleaning.tables import CleanTables, clean_order_payments
from duecourse.plans.features.caps import Caps
from duecourse.sources.schemas import ITEMS, PRODUCTS, SELLERS, TRANSLATIONS

ITEM_INPUT_TABLES = (ITEMS, PRODUCTS, SELLERS, TRANSLATIONS)
ORDER_AMOUNT_TYPE = "decimal(14,2)"
CATEGORY_COL = "product_category_name"
WEIGHT_COL = "product_weight_g"
ITEM_ATTRIBUTE_COLUMNS = (CATEGORY_COL, WEIGHT_COL, "seller_state")
CAPPED_AMOUNT_COLUMNS = (
    "item_value_capped",
    "freight_value_capped",
    "avg_item_price_capped",
)

# Product categories that get their own bucket.
MAIN_CATEGORIES = (
    "bed_bath_table",
    "health_beauty",
    "sports_leisure",
    "computers_accessories",
    "furniture_decor",
    "housewares",
    "watches_gifts",
    "telephony",
)

# An order's price and freight totals before rounding, in ten-thousandths.
EXACT_TOTAL_COLUMNS = ("price_units", "freight_units")


def enrich_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join category, weight and seller state onto stored items, dropping unmatched items."""
    products = products.select("product_id", CATEGORY_COL, WEIGHT_COL)
    sellers = sellers.select("seller_id", "seller_state")
    with_product = join_dimension(items, products, ["product_id"], census=items)
    return join_dimension(with_product, sellers, ["seller_id"], census=items)


def build_enriched_items(tables: CleanTables) -> DataFrame:
    """Return all clean items that have a known product and seller, with their attributes."""
    return enrich_items(tables.stored_items, tables.stored_products, tables[SELLERS])


def with_amounts(totals: DataFrame) -> DataFrame:
    """Add the three capped amounts from the item count and exact totals, rounding each once."""
    price, freight = map(col, EXACT_TOTAL_COLUMNS)
    amounts = {
        "item_value_capped": to_money(price),
        "freight_value_capped": to_money(freight),
        "avg_item_price_capped": to_money(price, divided_by=col("item_count")),
    }
    return totals.withColumns(
        {name: amount.cast(ORDER_AMOUNT_TYPE) for name, amount in amounts.items()}
    )


def aggregate_item_amounts(capped_df: DataFrame) -> DataFrame:
    """Compute only each order's item count and amounts; much cheaper than :func:`aggregate_items`."""
    return with_amounts(
        _with_additive_measures(capped_df).groupBy("order_id").agg(*_total_aggregates())
    )


def aggregate_items(capped_df: DataFrame, census: DataFrame) -> DataFrame:
    """Compute each order's item count, amounts, distinct counts, dominant category and max weight.

    The dominant category is the most frequent non-null one, with ties broken by ascending name.

    Items are shuffled once, by ``order_id``. If ``census`` (the stored items) has hot keys, items
    are first pre-aggregated map-side by order, category and seller state to reduce skew.
    """
    aggregates = [*_total_aggregates(), F.max(WEIGHT_COL).alias(WEIGHT_COL)]
    measures = _with_additive_measures(capped_df).select(
        "order_id", *ITEM_ATTRIBUTE_COLUMNS, "item_count", *EXACT_TOTAL_COLUMNS
    )
    if find_hot_keys(census, ["order_id"]):
        measures = measures.groupBy("order_id", CATEGORY_COL, "seller_state").agg(
            *aggregates
        )
    state_window = Window.partitionBy("order_id", "seller_state").orderBy(CATEGORY_COL)
    distinct_state = when(row_number().over(state_window) == 1, col("seller_state"))
    category_totals = (
        measures.repartition("order_id")
        .withColumn("state_once", distinct_state)
        .groupBy("order_id", CATEGORY_COL)
        .agg(*aggregates, count("state_once").alias("states"))
    )
    sort_key = when(
        isnotnull(CATEGORY_COL), struct(negative("item_count"), CATEGORY_COL)
    )
    dominant_category = F.min(sort_key)[CATEGORY_COL]
    order_totals = category_totals.groupBy("order_id").agg(
        *_total_aggregates(),
        count(CATEGORY_COL).alias("distinct_categories"),
        dominant_category.alias("dominant_category"),
        bucket_category(dominant_category, MAIN_CATEGORIES).alias(
            "product_category_bucket"
        ),
        F.sum("states").alias("distinct_seller_states"),
        F.max(WEIGHT_COL).alias("max_product_weight_g"),
    )
    return with_amounts(order_totals)


def aggregate_payments(
    payments: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Compute each order's total paid, maximum installments and distinct payment type count.

    The distinct count needs an extra shuffle, unless ``census`` shows no hot keys and payments
    can safely be repartitioned by ``order_id`` first.
    """
    if census is not None and not find_hot_keys(census, ["order_id"]):
        payments = payments.repartition("order_id")
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(ORDER_AMOUNT_TYPE).alias("payment_value"),
        F.max("payment_installments").alias("max_payment_installments"),
        count_distinct("payment_type").alias("payment_type_count"),
    )


def capped_items(spark: SparkSession, source: str) -> DataFrame:
    """Return clean items with their product and seller attributes and capped amounts."""
    tables = CleanTables.read(spark, source, *ITEM_INPUT_TABLES)
    capped_df = Caps.fit(tables.stored_items).apply(build_enriched_items(tables))
    id_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    return capped_df.select(
        *id_cols, *ITEM_ATTRIBUTE_COLUMNS, "price_capped", "freight_capped"
    )


def order_item_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return item features for every order that has an item with a known product and seller."""
    tables = CleanTables.read(spark, source, *ITEM_INPUT_TABLES)
    capped_df = Caps.fit(tables.stored_items).apply(build_enriched_items(tables))
    return aggregate_items(capped_df, tables.stored_items).select(
        "order_id",
        "item_count",
        *CAPPED_AMOUNT_COLUMNS,
        "distinct_categories",
        "dominant_category",
        "product_category_bucket",
        "distinct_seller_states",
        "max_product_weight_g",
    )


def order_payment_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return payment features for every order id that has a payment. Payments are not capped."""
    return aggregate_payments(clean_order_payments(spark, source))


def _with_additive_measures(capped_df: DataFrame) -> DataFrame:
    units = [to_units(col("price_capped")), to_units(col("freight_capped"))]
    return capped_df.withColumns(
        {"item_count": lit(1), **dict(zip(EXACT_TOTAL_COLUMNS, units))}
    )


def _total_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("item_count", *EXACT_TOTAL_COLUMNS)]

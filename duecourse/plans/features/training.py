"""Leakage-free features for model evaluation, with caps fitted only on amounts before a cutoff."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from duecourse.functions.amounts import null_to_zero, to_units
from duecourse.functions.times import timestamp_ntz_literal
from duecourse.operators.joins import join_dimension, prefilter_by_keys
from duecourse.operators.screens import KeyFilter, fingerprint
from duecourse.operators.skew import fits_broadcast
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import AMOUNT_COLUMNS, CAP_TYPE, Caps, fit_caps
from duecourse.plans.features.context import (
    label_orders,
    with_item_features,
    with_payment_features,
)
from duecourse.plans.features.history import HISTORY_COLUMNS, with_history_features
from duecourse.plans.features.rollups import (
    CAPPED_AMOUNT_COLUMNS,
    EXACT_TOTAL_COLUMNS,
    ITEM_ATTRIBUTE_COLUMNS,
    ITEM_INPUT_TABLES,
    build_enriched_items,
    with_amounts,
)
from duecourse.plans.features.store import CONTEXT_COLUMNS
from duecourse.plans.orders import DELIVERED, PURCHASED_AT_COL, outcome_known_at
from duecourse.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import (
    materialize,
    materialize_step,
    resolve_output_folder,
)

TRAINING_CUTOFF = date(2023, 7, 1)


def purchased_before(cutoff: date) -> Column:
    """Return whether an order was placed before the cutoff."""
    return col(PURCHASED_AT_COL) < timestamp_ntz_literal(cutoff)


def outcome_known_before(cutoff: date) -> Column:
    """Return whether an order is eligible for training: placed and delivered before the cutoff."""
    return outcome_known_at() < timestamp_ntz_literal(cutoff)


@dataclass(frozen=True)
class UncappedOrders:
    """The uncapped feature table, materialized for reuse with different caps.

    Cleaning, joins, rollups and history are computed once. Applying caps only subtracts the excess
    amounts, which affects about 2% of items, and recomputes history for the affected customers.
    """

    orders: DataFrame
    """The modelled orders with their delivery time, uncapped totals and all other features."""
    items: DataFrame
    """Amounts and purchase times of those orders' clean items, regardless of product or seller."""
    counted_items: DataFrame
    """The items included in order totals."""

    @classmethod
    def build(cls, tables: CleanTables) -> UncappedOrders:
        """Build the uncapped features, adding payment features if the tables include payments."""
        enriched_items = materialize(
            build_enriched_items(tables).select(
                "order_id", *AMOUNT_COLUMNS, *ITEM_ATTRIBUTE_COLUMNS
            )
        )
        orders = with_item_features(
            label_orders(tables), enriched_items, Caps(), enriched_items
        )
        if PAYMENTS in tables.raw:
            orders = with_payment_features(orders, tables.settled(PAYMENTS))
        selected_columns = {*CONTEXT_COLUMNS, *EXACT_TOTAL_COLUMNS, DELIVERED} - set(
            CAPPED_AMOUNT_COLUMNS
        )
        orders = orders.select(
            *[name for name in orders.columns if name in selected_columns]
        )
        orders = materialize_step(
            orders.sparkSession, _with_history_from_totals, orders
        )
        timestamped_items = join_dimension(
            tables.stored_items,
            orders.select("order_id", PURCHASED_AT_COL),
            ["order_id"],
        )
        return cls(
            orders,
            materialize(timestamped_items.select(PURCHASED_AT_COL, *AMOUNT_COLUMNS)),
            enriched_items,
        )

    def items_before(self, cutoff: date) -> DataFrame:
        """Return the items of orders placed before the cutoff."""
        return self.items.where(purchased_before(cutoff))

    def caps_before(self, cutoff: date) -> Caps:
        """Fit caps on the items purchased before the cutoff."""
        return Caps.fit(self.items_before(cutoff))

    def features(self, caps: Caps, until: date | None = None) -> DataFrame:
        """Return all features with caps applied, for orders placed before ``until`` if given.

        Only customers with a capped order are shuffled and materialized again. The result scans their
        rows and the uncapped rows of all other customers, so it is cheap to read repeatedly.
        """
        orders = (
            self.orders if until is None else self.orders.where(purchased_before(until))
        )
        excess_by_order = caps.excess(self.counted_items).groupBy("order_id")
        excess_totals = excess_by_order.agg(
            *[F.sum(to_units(col(name))).alias(name) for name in AMOUNT_COLUMNS]
        )
        customer_filter = KeyFilter()
        if not fits_broadcast(orders):
            excess_totals = materialize(excess_totals)
            orders_over_cap = prefilter_by_keys(
                orders, excess_totals.select("order_id")
            )
            customer_filter = KeyFilter.of(
                orders_over_cap.select(fingerprint(["customer_key"]))
            )
        capped_totals = {
            total: col(total) - null_to_zero(col(name))
            for total, name in zip(EXACT_TOTAL_COLUMNS, AMOUNT_COLUMNS)
        }
        affected_orders = customer_filter.passed(orders, ["customer_key"]).drop(
            *HISTORY_COLUMNS
        )
        capped_orders = (
            affected_orders.join(excess_totals, "order_id", "left")
            .withColumns(capped_totals)
            .drop(*AMOUNT_COLUMNS)
        )
        recomputed_orders = materialize_step(
            orders.sparkSession, _with_history_from_totals, capped_orders
        )
        unchanged_orders = customer_filter.rejected(orders, ["customer_key"])
        return with_amounts(recomputed_orders.unionByName(unchanged_orders)).drop(
            *EXACT_TOTAL_COLUMNS
        )


def features_with_training_caps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit caps on the orders placed before the cutoff, save them, and apply them to all orders."""
    tables = CleanTables.read(spark, source, ORDERS, CUSTOMERS, *ITEM_INPUT_TABLES)
    uncapped = UncappedOrders.build(tables)
    caps_table = Table(resolve_output_folder(spark, output) / "training_caps")
    stored_caps = caps_table.replace(
        fit_caps(uncapped.items_before(cutoff)), cutoff=cutoff.isoformat()
    )
    caps = Caps.from_table(stored_caps)
    return uncapped.features(caps).select(
        "order_id",
        when(purchased_before(cutoff), "train").otherwise("test").alias("split"),
        lit(caps.price).cast(CAP_TYPE).alias("price_cap"),
        lit(caps.freight).cast(CAP_TYPE).alias("freight_cap"),
        *CAPPED_AMOUNT_COLUMNS,
        "prior_three_order_value",
    )


def _with_history_from_totals(orders: DataFrame) -> DataFrame:
    """Add history features from exact totals. Rounded amounts are derivable, so they are omitted."""
    orders_with_value = with_amounts(orders).select(
        *orders.columns, "item_value_capped"
    )
    return with_history_features(orders_with_value).drop("item_value_capped")

"""Deduplication and value normalization rules for each raw table."""

from __future__ import annotations

from pyspark.sql.functions import trim

from duecourse.functions.amounts import floor_at_zero
from duecourse.functions.text import lower_or_null, trim_or_null, upper_or_null
from duecourse.operators.cleaning import CleaningSpec, largest, present, smallest
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)

CLEANING_RULES = {
    ORDERS: CleaningSpec(
        "order_id",
        prefer={"order_purchase_timestamp": smallest},
        repairs={"customer_id": trim, "order_status": lower_or_null},
    ),
    ITEMS: CleaningSpec(
        "order_id",
        "order_item_id",
        number_required=True,
        prefer={"product_id": present, "seller_id": present, "price": present},
        repairs={
            "product_id": trim,
            "seller_id": trim,
            "price": floor_at_zero,
            "freight_value": floor_at_zero,
        },
    ),
    PAYMENTS: CleaningSpec(
        "order_id",
        "payment_sequential",
        prefer={"payment_value": largest},
        repairs={
            "payment_type": lower_or_null,
            "payment_installments": floor_at_zero,
            "payment_value": floor_at_zero,
        },
    ),
    CUSTOMERS: CleaningSpec(
        "customer_id",
        prefer={"customer_unique_id": present},
        repairs={
            "customer_unique_id": trim_or_null,
            "customer_city": lower_or_null,
            "customer_state": upper_or_null,
        },
    ),
    PRODUCTS: CleaningSpec(
        "product_id", repairs={"product_category_name": lower_or_null}
    ),
    SELLERS: CleaningSpec(
        "seller_id",
        repairs={"seller_city": lower_or_null, "seller_state": upper_or_null},
    ),
}

"""Schemas and expected key constraints for the raw marketplace tables.

The source does not enforce these keys. Any column may be null and any row may be duplicated.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duecourse.operators.constraints import PRIMARY_KEY, UNIQUE, Constraint

ORDERS = "raw_orders"
ITEMS = "raw_order_items"
PAYMENTS = "raw_order_payments"
CUSTOMERS = "raw_customers"
PRODUCTS = "raw_products"
SELLERS = "raw_sellers"
TRANSLATIONS = "raw_product_category_translation"
ORDER_UPDATES = "raw_order_updates"

ENTITY_TABLES = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS, SELLERS)
FEATURE_INPUT_TABLES = (*ENTITY_TABLES, TRANSLATIONS)

_STRING = StringType()
_INT = IntegerType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = {
    "order_id": _STRING,
    "customer_id": _STRING,
    "order_status": _STRING,
    "order_purchase_timestamp": _TIMESTAMP,
    "order_approved_at": _TIMESTAMP,
    "order_delivered_carrier_date": _TIMESTAMP,
    "order_delivered_customer_date": _TIMESTAMP,
    "order_estimated_delivery_date": _TIMESTAMP,
}

SCHEMAS = {
    ORDERS: _build_schema(**_ORDER_COLUMNS),
    ITEMS: _build_schema(
        order_id=_STRING,
        order_item_id=_INT,
        product_id=_STRING,
        seller_id=_STRING,
        shipping_limit_date=_TIMESTAMP,
        price=_MONEY,
        freight_value=_MONEY,
    ),
    PAYMENTS: _build_schema(
        order_id=_STRING,
        payment_sequential=_INT,
        payment_type=_STRING,
        payment_installments=_INT,
        payment_value=_MONEY,
    ),
    CUSTOMERS: _build_schema(
        customer_id=_STRING,
        customer_unique_id=_STRING,
        customer_zip_code_prefix=_INT,
        customer_city=_STRING,
        customer_state=_STRING,
    ),
    PRODUCTS: _build_schema(
        product_id=_STRING,
        product_category_name=_STRING,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
    SELLERS: _build_schema(
        seller_id=_STRING,
        seller_zip_code_prefix=_INT,
        seller_city=_STRING,
        seller_state=_STRING,
    ),
    TRANSLATIONS: _build_schema(
        product_category_name=_STRING, product_category_name_english=_STRING
    ),
    ORDER_UPDATES: _build_schema(
        update_id=LongType(), updated_at=_TIMESTAMP, **_ORDER_COLUMNS
    ),
}

ITEM_KEY = Constraint(PRIMARY_KEY, ITEMS, ("order_id", "order_item_id"))

PRIMARY_KEYS = (
    Constraint(PRIMARY_KEY, ORDERS, ("order_id",)),
    ITEM_KEY,
    Constraint(PRIMARY_KEY, PAYMENTS, ("order_id", "payment_sequential")),
    Constraint(PRIMARY_KEY, CUSTOMERS, ("customer_id",)),
    Constraint(PRIMARY_KEY, PRODUCTS, ("product_id",)),
    Constraint(PRIMARY_KEY, SELLERS, ("seller_id",)),
)

# Products join on the normalized name, so names that normalize to the same key duplicate item rows.
TRANSLATION_KEY = Constraint(
    UNIQUE, TRANSLATIONS, ("product_category_name",), fold_text=True
)

ITEM_FOREIGN_KEYS = {
    "order": Constraint.reference(ITEMS, "order_id", ORDERS),
    "product": Constraint.reference(ITEMS, "product_id", PRODUCTS),
    "seller": Constraint.reference(ITEMS, "seller_id", SELLERS),
}

FOREIGN_KEYS = (
    Constraint.reference(ORDERS, "customer_id", CUSTOMERS),
    *ITEM_FOREIGN_KEYS.values(),
    Constraint.reference(PAYMENTS, "order_id", ORDERS),
)

EXPECTED_CONSTRAINTS = (*PRIMARY_KEYS, TRANSLATION_KEY, *FOREIGN_KEYS)

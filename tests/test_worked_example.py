"""Test features and audit results against hand-calculated values for a small set of orders.

The expected values are independent of both the jobs and their SQL definitions, so they
catch logic errors that the two implementations might share.
"""

from __future__ import annotations

import pytest

from duecourse.plans.audit.defects import defect_counts
from duecourse.plans.audit.outcomes import target_rate
from duecourse.plans.features.caps import price_caps
from duecourse.plans.features.history import customer_history
from duecourse.plans.features.review import acceptance_checks, cohort_attrition
from duecourse.plans.features.rollups import order_item_rollup, order_payment_rollup
from duecourse.plans.features.store import FEATURE_TYPES, feature_store
from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)
from tests.sources import make_item, money, make_order, write_source

TABLES = {
    ORDERS: [
        make_order(
            "A", "c1", "delivered", "2018-01-07 10:00", "2018-01-15", "2018-01-15"
        ),
        make_order(" A ", "c1", "canceled", None, None, None),
        make_order(
            "B",
            "c2",
            " Delivered ",
            "2018-01-08 23:59",
            "2018-01-20 09:00",
            "2018-01-20",
        ),
        make_order("C", "c1", "shipped", "2018-01-09", None, "2018-01-25"),
        make_order(
            "D", "c2", "delivered", "2018-01-09 00:01", "2018-01-12", "2018-01-19"
        ),
        make_order(
            "E", "c3", "delivered", "2018-02-03 12:00", "2018-02-20", "2018-02-10"
        ),
        make_order("F", "c3", "delivered", "2018-02-01", "2018-02-05", "2018-02-10"),
    ],
    ITEMS: [
        make_item("A", 1, "p1", "s1", 10, 1),
        make_item("A", 1, None, "s1", 99, 9),
        make_item("A", 2, "p2", "s2", "20.01", 2),
        make_item("B", 1, "p2", "s1", 1000, 50),
        make_item("D", 1, "p3", "s1", -5, None),
        make_item("E", 1, "p1", "s2", 30, 3),
        make_item("F", 1, "pX", "s1", 40, 4),
        make_item("Z", 1, "p1", "sX", 50, 5),
    ],
    CUSTOMERS: [
        ("c1", "u1", None, None, " sp "),
        ("c1", None, None, None, "RJ"),
        ("c2", "u1", None, None, "S1"),
        ("c3", " ", None, None, None),
    ],
    PRODUCTS: [
        ("p1", " Telefonia ", 100, None, None, None),
        ("p2", "artes", 500, None, None, None),
        ("p3", None, None, None, None, None),
    ],
    TRANSLATIONS: [("telefonia", "Telephony")],
    SELLERS: [("s1", None, None, "sp"), ("s2", None, None, "RJ")],
    PAYMENTS: [
        ("A", 1, "voucher", 1, money(5)),
        ("A", 1, "credit_card", 3, money(25)),
        ("A", 2, " Voucher ", -1, money("8.01")),
        ("B", None, " ", None, money(-2)),
    ],
}


def to_amounts(*values: str) -> list:
    return list(map(money, values))


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("example"), TABLES)


def test_price_caps_match_expected_values(spark, example):
    # Seven clean items put the percentile at position 5.94: 50 + 0.94 * 950 and 5 + 0.94 * 45.
    assert list(price_caps(spark, example).first()) == [7, *to_amounts("943", "47.3")]


def test_feature_store_matches_expected_schema_and_values(spark, example):
    features_df = feature_store(spark, example)
    assert features_df.dtypes == list(FEATURE_TYPES.items())
    rows = features_df.orderBy("order_id").collect()
    expected = {
        "order_id": ["A", "B", "D", "E"],
        "customer_key": ["u1", "u1", "u1", "c3"],
        "customer_state": ["SP", "S1", "S1", None],
        "purchase_month": [1, 1, 1, 2],
        "purchase_day_of_week": [0, 1, 2, 6],
        "item_count": [2, 1, 1, 1],
        "item_value_capped": to_amounts("30.01", "943", "0", "30"),
        "freight_value_capped": to_amounts("3", "47.3", "0", "3"),
        "avg_item_price_capped": to_amounts("15.01", "943", "0", "30"),
        "distinct_categories": [2, 1, 0, 1],
        "product_category_bucket": ["other", "other", "unknown", "telephony"],
        "distinct_seller_states": [2, 1, 1, 1],
        "max_product_weight_g": [500, 500, None, 100],
        "payment_value": to_amounts("33.01", "0", "0", "0"),
        "max_payment_installments": [3, 0, 0, 0],
        "payment_type_count": [2, 0, 0, 0],
        "prior_customer_orders": [0, 1, 2, 0],
        "days_since_prior_purchase": [None, 1, 1, None],
        "prior_three_order_value": to_amounts("0", "30.01", "973.01", "0"),
        "promised_delivery_days": to_amounts("7.58", "11", "10", "6.5"),
        "is_late_delivery": [0, 1, 0, 1],
    }
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_audit_results_match_expected_values(spark, example):
    assert dict(defect_counts(spark, example).drop("table_name").collect()) == {
        "customer_state": 1,
        "seller_state": 0,
        "price": 1,
        "freight_value": 0,
        "delivery_dates": 2,
        "orphan_order_id": 1,
        "orphan_product_id": 2,
        "orphan_seller_id": 1,
    }
    assert tuple(target_rate(spark, example).first()) == (5, 0.4)
    exclusion_reasons = cohort_attrition(spark, example).drop("order_status").collect()
    assert dict(exclusion_reasons) == {"C": "not_delivered", "F": "only_orphan_items"}


def test_customer_history_breaks_timestamp_ties_by_order_id(spark, tmp_path):
    timestamps = ("2018-01-01", "2018-01-05", "2018-01-09")
    tables = {
        **TABLES,
        ORDERS: [
            make_order(f"o{n}", "c1", "delivered", *timestamps) for n in range(1, 6)
        ],
        ITEMS: [make_item(f"o{n}", 1, "p1", "s1", n) for n in range(1, 6)],
    }
    rows = (
        customer_history(spark, write_source(tmp_path, tables))
        .orderBy("order_id")
        .collect()
    )
    assert [row.prior_three_order_value for row in rows] == [0, 1, 3, 6, 9]
    assert [row.days_since_prior_purchase for row in rows] == [None, 0, 0, 0, 0]


def test_acceptance_checks_detect_join_fan_out_from_duplicate_translation(
    spark, tmp_path
):
    source = write_source(tmp_path, {**TABLES, TRANSLATIONS: TABLES[TRANSLATIONS] * 2})
    failed_checks_df = acceptance_checks(spark, source).where("NOT passed")
    assert dict(failed_checks_df.select("check_name", "violations").collect()) == {
        "item_keys_before": 1,
        "no_item_fan_out": 2,
    }


@pytest.mark.parametrize("rollup", [order_item_rollup, order_payment_rollup])
def test_rollup_raises_on_decimal_overflow(spark, tmp_path, rollup):
    max_amount = "9999999999.99"
    tables = {
        **TABLES,
        ITEMS: [make_item("A", n, "p1", "s1", max_amount) for n in range(101)],
        PAYMENTS: [("A", n, "voucher", 1, money(max_amount)) for n in range(101)],
    }
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        rollup(spark, write_source(tmp_path, tables)).collect()

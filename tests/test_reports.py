"""Test reports on small synthetic datasets against manually calculated results."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from duecourse.errors import SourceError
from duecourse.operators.constraints import (
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    UNIQUE,
    Constraint,
)
from duecourse.plans.audit.feed import order_status_transitions, update_feed_quality
from duecourse.plans.audit.keys import declared_constraint_audit
from duecourse.plans.audit.references import find_references
from duecourse.plans.cleaning.addresses import address_state_repairs
from duecourse.plans.cleaning.review import cleaning_rejects
from duecourse.plans.delivery.survival import delivery_survival
from duecourse.plans.delivery.trends import overdue_backlog, rolling_late_rate
from duecourse.plans.features.drift import compute_psi
from duecourse.sources.catalog import CONSTRAINTS_FILE
from duecourse.sources.declarations import write_constraints
from duecourse.sources.schemas import CUSTOMERS, ITEMS, ORDER_UPDATES, ORDERS, SELLERS
from tests.comparison import assert_same_rows
from tests.sources import make_item, make_order, update, write_source

ONE_CUSTOMER = [("c1", None, None, None, "AA")]


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, tables: job(spark, write_source(tmp_path, tables)).collect()


def compute_drift(spark, **column_exprs: str) -> dict:
    """Compute PSI per feature over 200 orders, using those with ``id`` < 100 as the baseline."""
    defaults = {"customer_state": "'AA'", "product_category_bucket": "'other'"}
    select_exprs = [
        f"{expr} AS {name}" for name, expr in (defaults | column_exprs).items()
    ]
    features_df = spark.range(200).selectExpr("id < 100 AS older", *select_exprs)
    return {
        row.feature: row for row in compute_psi(features_df, col("older")).collect()
    }


def test_drift_detects_count_shift_from_one_to_zero(spark):
    drift = compute_drift(spark, payment_type_count="INT(id BETWEEN 2 AND 106)")[
        "payment_type_count"
    ]
    # Unpaid orders rise from 2 to 93 out of 100. Each count is smoothed by adding 0.5.
    expected = (93.5 - 2.5) / 101 * (math.log(93.5 / 2.5) - math.log(7.5 / 98.5))
    assert drift.stability_index == pytest.approx(expected) and drift.retrain


def test_time_dependent_features_do_not_trigger_retraining(spark):
    drift = compute_drift(
        spark,
        purchase_month="1 + id DIV 17",
        prior_customer_orders="id DIV 50",
        item_count="id % 4",
    )
    assert not any(row.retrain for row in drift.values())
    assert "purchase_month" not in drift and drift["item_count"].stability_index == 0


def test_status_transitions(report):
    orders = [
        make_order(order_id, "c1", "Shipped ", "2023-01-01", None, None)
        for order_id in "ab"
    ]
    updates = [
        update(1, 5, "a", "shipped"),
        *[update(2, 3, " a", "DELIVERED")] * 2,
        update(3, 5, "a", "delivered"),
        update(4, 1, "b", "shipped"),
        update(5, 2, "b", " "),
        update(6, 1, "new", "invoiced"),
        update(7, 2, "new", "approved"),
        update(8, 2, " ", "canceled"),
    ]
    assert_same_rows(
        report(order_status_transitions, {ORDERS: orders, ORDER_UPDATES: updates}),
        [
            ("shipped", "delivered", 2, 1, False),
            ("delivered", "shipped", 1, 1, True),
            ("shipped", None, 1, 1, None),
            ("invoiced", "approved", 1, 1, False),
        ],
    )


def test_update_feed_quality(report):
    updates = [
        *[update(1, 5, "a", "shipped")] * 3,
        update(2, 3, "a ", "approved"),
        update(3, 3, None, "shipped"),
        update(4, 5, "unheard_of", "shipped"),
    ]
    orders = [make_order("a", "c1", None, None, None, None)]
    assert_same_rows(
        report(update_feed_quality, {ORDERS: orders, ORDER_UPDATES: updates}),
        [(date(2023, 2, 3), 2, 0, 1, 0, 1), (date(2023, 2, 5), 2, 2, 0, 1, 0)],
    )


def test_survival_counts_undelivered_orders_as_at_risk(report):
    orders = [
        make_order(
            "a", "c1", "delivered", "2023-12-01 23:00", "2023-12-02 01:00", "2023-12-09"
        ),
        make_order("waiting", "c1", "shipped", "2023-12-29", None, "2024-01-09"),
        make_order("b", "c1", "delivered", "2023-12-01", "2023-12-04", "2023-12-09"),
        make_order("c", "c1", "delivered", "2023-12-01", "2023-12-06", "2023-12-09"),
        make_order(
            "backwards", "c1", "delivered", "2023-12-09", "2023-12-06", "2023-12-19"
        ),
        make_order("given_up", "c1", "canceled", "2023-12-01", None, "2023-12-09"),
    ]
    assert_same_rows(
        report(delivery_survival, {ORDERS: orders, CUSTOMERS: ONE_CUSTOMER}),
        [
            ("AA", 1, 4, 1, 0, 0.75),
            ("AA", 2, 3, 0, 1, 0.75),
            ("AA", 3, 2, 1, 0, 0.375),
            ("AA", 5, 1, 1, 0, 0.0),
        ],
    )


def test_overdue_backlog_daily_counts(report):
    orders = [
        make_order(
            "slow",
            "c1",
            "delivered",
            "2023-01-01 10:00",
            "2023-01-04 09:00",
            "2023-01-02",
        ),
        make_order("open", "c1", "shipped", "2023-01-03", None, "2023-01-20"),
        make_order("last", "c1", "shipped", "2023-01-05 08:00", None, "2023-01-20"),
        make_order("given_up", "c1", "canceled", "2023-01-01", None, "2023-01-02"),
    ]
    expected = {1: (0, 0), 2: (1, 0), 3: (2, 1), 4: (2, 1), 5: (1, 0)}
    assert_same_rows(
        report(overdue_backlog, {ORDERS: orders}),
        [(date(2023, 1, day), *counts) for day, counts in expected.items()],
    )


def test_rolling_late_rate_uses_28_day_window(report):
    orders = [
        make_order("late", "c1", "delivered", "2022-12-01", "2023-01-01", "2022-12-20"),
        make_order("a", "c1", "delivered", "2022-12-01", "2023-01-28", "2023-03-01"),
        make_order("b", "c1", "delivered", "2022-12-01", "2023-01-29", "2023-03-01"),
    ]
    assert_same_rows(
        report(rolling_late_rate, {ORDERS: orders, CUSTOMERS: ONE_CUSTOMER}),
        [
            ("AA", date(2023, 1, 1), 1, 1, 1, 1, 1.0),
            ("AA", date(2023, 1, 28), 1, 0, 2, 1, 0.5),
            ("AA", date(2023, 1, 29), 1, 0, 2, 0, 0.0),
        ],
    )


def test_every_rejected_row_has_a_reason(report):
    valid_item = make_item("o", 1, "p", "s", 5)
    null_price_item = make_item(" o", 1, "p", "s", None)
    items = [
        valid_item,
        valid_item,
        valid_item,
        null_price_item,
        null_price_item,
        make_item("o", None, "p", "s", 5),
    ]
    assert_same_rows(
        report(cleaning_rejects, {ITEMS: items}),
        [
            (ITEMS, "o", 1, "exact_repeat", 2),
            (ITEMS, "o", 1, "superseded", 2),
            (ITEMS, "o", None, "invalid_key", 1),
        ],
    )


def test_state_repair_requires_strict_majority(report):
    zip_states = [(1, "aa"), (1, "AA"), (1, "BB"), (2, "AA"), (2, "BB"), (0, "AA")]
    sellers = [
        (f"s{i}", prefix, None, state) for i, (prefix, state) in enumerate(zip_states)
    ]
    customers = [
        ("x", None, 1, None, "AA\n"),
        ("y", None, 2, None, None),
        ("z", None, 0, "", "a1"),
    ]
    assert_same_rows(
        report(address_state_repairs, {CUSTOMERS: customers, SELLERS: sellers}),
        [
            (CUSTOMERS, "x", 1, "AA\n", 3, 2, "AA"),
            (CUSTOMERS, "y", 2, None, 2, 1, None),
            (CUSTOMERS, "z", 0, "A1", 0, 0, None),
        ],
    )


def test_foreign_keys_are_inferred_from_values_and_types_only(spark):
    tables = {
        "parents": spark.range(10).selectExpr(
            "least(id, 8) AS `a.b`", "least(id, 7) AS dull"
        ),
        "children": spark.range(10).selectExpr(
            "INT(IF(id = 9, 99, id % 3)) AS mostly",
            "IF(id > 7, 99, id % 3) AS too_few",
            "STRING(id % 3) AS as_text",
        ),
    }
    assert find_references(spark, tables).collect() == [
        ("children", "mostly", "parents", "a.b", 10, 9, 10, 9, 0.9)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_constraints_follow_sql_null_semantics(spark, folder):
    rows = [
        (1, "x"),
        (1, "x"),
        (1, " x"),
        (None, "x"),
        (None, "x"),
        (2, None),
        (2, "y"),
    ]
    spark.createDataFrame(rows, "n int, t string").write.parquet(
        (folder / "raw_child").uri
    )
    spark.sql("SELECT 'x' AS name, 1L AS number").write.parquet(
        (folder / "raw_parent").uri
    )
    assert declared_constraint_audit(spark, folder.uri).isEmpty()

    child_constraints = [
        Constraint(kind, "raw_child", ("t", "n"))
        for kind in (PRIMARY_KEY, UNIQUE, NOT_NULL)
    ]
    foreign_key = Constraint(
        FOREIGN_KEY, "raw_child", ("n", "t"), "raw_parent", ("number", "name")
    )
    write_constraints(folder / CONSTRAINTS_FILE, [*child_constraints, foreign_key])
    assert_same_rows(
        declared_constraint_audit(spark, folder.uri).drop("table_name").collect(),
        [
            (PRIMARY_KEY, "n,t", None, 7, 5),
            (UNIQUE, "n,t", None, 7, 2),
            (NOT_NULL, "n,t", None, 7, 3),
            (FOREIGN_KEY, "n,t", "raw_parent.number,name", 7, 2),
        ],
    )


def test_constraint_on_missing_column_raises(spark, empty, tmp_path):
    constraints_path = Path(tmp_path, "declared.json")
    constraints_path.write_text(
        '[{"kind": "UNIQUE", "table": "raw_orders", "columns": ["nothing"]}]'
    )
    with pytest.raises(SourceError, match="raw_orders.nothing"):
        declared_constraint_audit(spark, empty, str(constraints_path))

"""Test that multiple reports can derive constraint metrics from shared key counts."""

from __future__ import annotations

import pytest

from duecourse.operators.constraints import (
    PRIMARY_KEY,
    UNIQUE,
    Constraint,
    build_shared_counter,
    tally_constraints,
)
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import ITEM_KEY, ITEMS, ORDERS
from tests.plans import count_shuffled_rows


@pytest.mark.usefixtures("as_if_large")
def test_shared_counter_returns_same_metrics_without_recomputing(spark, awkward):
    tables = Source(spark, awkward).tables(ORDERS, ITEMS)
    constraints = [
        ITEM_KEY,
        Constraint(PRIMARY_KEY, ORDERS, ("order_id",)),
        Constraint(UNIQUE, ORDERS, ("customer_id",), fold_text=True),
        Constraint.reference(ITEMS, "order_id", ORDERS),
    ]

    def compute_metrics(count_fn):
        counts_df, metric_exprs = count_fn(tables, constraints)
        return counts_df.agg(
            *[expr for constraint in constraints for expr in metric_exprs[constraint]]
        )

    shared_metrics_df = compute_metrics(build_shared_counter(tables, constraints))
    assert shared_metrics_df.collect() == compute_metrics(tally_constraints).collect()
    assert count_shuffled_rows(shared_metrics_df) <= 1

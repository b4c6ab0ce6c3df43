"""Check which order columns are shuffled for the customer join."""

from __future__ import annotations

import pytest

from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.context import label_orders
from duecourse.plans.orders import (
    DELIVERED,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    STATUS_COL,
)
from tests.comparison import assert_same_rows, get_definition_rows
from tests.plans import get_shuffled_columns


@pytest.mark.usefixtures("as_if_large")
def test_label_is_shuffled_instead_of_its_source_columns(spark, awkward):
    output_columns = ["order_id", "promised_delivery_days", LABEL_COL]
    orders_df = label_orders(CleanTables.read(spark, awkward)).select(*output_columns)
    expected = [
        [row[name] for name in output_columns]
        for row in get_definition_rows(awkward, "labelled_orders")
    ]
    assert_same_rows(orders_df.collect(), expected)
    shuffled = {name for columns in get_shuffled_columns(orders_df) for name in columns}
    assert LABEL_COL in shuffled and not shuffled & {
        STATUS_COL,
        ESTIMATED_DELIVERY_COL,
        DELIVERED,
    }

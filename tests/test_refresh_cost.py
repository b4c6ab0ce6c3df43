"""Check that a refresh scans each large raw table only once."""

from __future__ import annotations

import pytest

from duecourse.plans.features import updates
from duecourse.plans.features.caps import Caps
from duecourse.sources.catalog import Source
from duecourse.sources.schemas import (
    CUSTOMERS,
    FEATURE_INPUT_TABLES,
    ITEMS,
    ORDER_UPDATES,
    PAYMENTS,
)


@pytest.mark.usefixtures("as_if_large")
def test_changed_orders_are_rebuilt_without_rescanning_large_tables(
    spark, small_sample
):
    raw_tables = Source(spark, small_sample).tables(
        *FEATURE_INPUT_TABLES, ORDER_UPDATES
    )
    rebuilt_df = updates._build_context_features(
        updates.get_latest_states(raw_tables[ORDER_UPDATES]), raw_tables, Caps()
    )
    large_table_files = {
        file
        for name in (ITEMS, PAYMENTS, CUSTOMERS)
        for file in raw_tables[name].inputFiles()
    }
    assert not large_table_files & set(rebuilt_df.inputFiles())

"""Check that applying new caps recomputes orders only for customers whose amounts are clipped."""

from __future__ import annotations

from decimal import Decimal

import pytest

from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.store import FEATURE_COLUMNS
from duecourse.plans.features.training import UncappedOrders
from duecourse.plans.models.promises import delivery_promise_model
from duecourse.plans.models.risk import late_delivery_classifier
from tests.comparison import assert_matches_definition, get_definition_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def uncapped(spark, small_sample) -> UncappedOrders:
    return UncappedOrders.build(CleanTables.read(spark, small_sample))


def test_capping_materializes_only_affected_customer_histories(
    uncapped, small_sample, rows_written
):
    (caps_row,) = get_definition_rows(small_sample, "price_caps")
    caps = Caps(
        Decimal(str(caps_row["price_cap"])), Decimal(str(caps_row["freight_cap"]))
    )
    features_df = uncapped.features(caps).select(*FEATURE_COLUMNS)
    assert_matches_definition(features_df, small_sample, "feature_store")
    assert 0 < rows_written("payment_value") < uncapped.orders.count()


def test_delivery_promise_model_does_not_materialize_full_feature_table(
    spark, uncapped, small_sample, rows_written, monkeypatch
):
    monkeypatch.setattr(UncappedOrders, "build", lambda tables: uncapped)
    assert delivery_promise_model(spark, small_sample).first().suggested_days > 0
    assert rows_written("payment_value") < uncapped.orders.count()


def test_classifier_does_not_materialize_full_feature_table(
    spark, uncapped, small_sample, rows_written, monkeypatch
):
    monkeypatch.setattr(UncappedOrders, "build", lambda tables: uncapped)
    assert (
        0 < late_delivery_classifier(spark, small_sample).first().late_probability < 1
    )
    assert rows_written("payment_value") < uncapped.orders.count()

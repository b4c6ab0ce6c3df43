"""Check the number of shuffles needed to build payment features."""

from __future__ import annotations

from duecourse.plans.features.context import with_payment_features
from tests.plans import get_shuffled_columns


def test_unskewed_payments_are_shuffled_once(spark):
    payments_df = spark.range(60).selectExpr(
        "id % 20 AS order_id",
        "string(id DIV 40) AS payment_type",
        "int(id DIV 20) AS payment_installments",
        "1.50 AS payment_value",
    )
    features_df = with_payment_features(spark.range(20).toDF("order_id"), payments_df)
    assert sorted(map(tuple, features_df.collect())) == [
        (order_id, 4.5, 2, 2) for order_id in range(20)
    ]
    assert sum(len(columns) > 1 for columns in get_shuffled_columns(features_df)) == 1

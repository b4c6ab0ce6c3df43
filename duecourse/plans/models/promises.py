"""Estimate delivery times that meet a target on-time rate."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, greatest, least, lit, sinh

from duecourse.functions.times import elapsed_days
from duecourse.operators.quantiles import exact_quantiles
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.training import (
    TRAINING_CUTOFF,
    UncappedOrders,
    outcome_known_before,
    purchased_before,
)
from duecourse.plans.models.predictors import apply_model, fit_model
from duecourse.plans.orders import DELIVERED, PURCHASED_AT_COL

TARGET_COVERAGE = 0.9


def suggest_delivery_days(train_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Train on ``actual_days`` and add ``suggested_days``, which 90% of orders should meet.

    Delays are multiplicative, so the regression uses a log-like scale (the inverse hyperbolic
    sine, which also handles negative durations). The 90th percentile of the training residuals is
    added as a margin. The suggestion is null if the training set is empty.
    """
    train_df = train_df.withColumn("target", asinh("actual_days"))
    train_count, min_target, max_target = train_df.agg(
        count("*"), F.min("target"), F.max("target")
    ).first()
    if not train_count:
        return orders.withColumn("suggested_days", lit(None).cast("double"))
    estimator = LinearRegression(
        labelCol="target",
        regParam=1 / train_count,
        standardization=False,
        solver="normal",
    )
    model = fit_model(train_df, estimator)
    residuals = apply_model(model, train_df).selectExpr("target - prediction AS error")
    margin = (
        exact_quantiles(residuals, ["error"], margin=TARGET_COVERAGE).first().margin
    )
    upper_bound = col("prediction") + margin
    clipped_bound = least(greatest(upper_bound, lit(min_target)), lit(max_target))
    suggested_days = sinh(clipped_bound).alias("suggested_days")
    return apply_model(model, orders).select(*orders.columns, suggested_days)


def delivery_promise_model(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return suggested and actual delivery days for each order placed on or after the cutoff."""
    uncapped = UncappedOrders.build(CleanTables.read(spark, source))
    features = uncapped.features(uncapped.caps_before(cutoff))
    features = features.withColumn(
        "actual_days", elapsed_days(col(PURCHASED_AT_COL), col(DELIVERED))
    )
    predictions = suggest_delivery_days(
        features.where(outcome_known_before(cutoff)),
        features.where(~purchased_before(cutoff)),
    )
    return predictions.select("order_id", "actual_days", "suggested_days")

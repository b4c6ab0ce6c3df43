"""Preprocess features into model inputs, excluding ids, the label and post-purchase events."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    lit,
    log1p,
    map_from_arrays,
    spark_partition_id,
    when,
)

from duecourse.functions.amounts import floor_at_zero, null_to_zero
from duecourse.functions.text import is_state_code

NUMERIC_FEATURES = (
    "item_count",
    "item_value_capped",
    "freight_value_capped",
    "avg_item_price_capped",
    "distinct_categories",
    "distinct_seller_states",
    "max_product_weight_g",
    "payment_value",
    "max_payment_installments",
    "payment_type_count",
    "prior_customer_orders",
    "days_since_prior_purchase",
    "prior_three_order_value",
    "promised_delivery_days",
)
NULLABLE_NUMERIC_FEATURES = ("max_product_weight_g", "days_since_prior_purchase")
CATEGORICAL_FEATURES = (
    "customer_state",
    "product_category_bucket",
    "purchase_month",
    "purchase_day_of_week",
)

#: Maximum training rows cached and reread per task. Tree models keep several copies of each row.
MAX_TASK_ROWS = 1_000_000
MAX_TREE_TASK_ROWS = 100_000


def fit_model(train_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit the preprocessing pipeline, then fit the estimator on its ``features`` column."""
    stages = [
        VectorAssembler(
            inputCols=[f"_log_{name}" for name in NUMERIC_FEATURES],
            outputCol="_measures",
        ),
        StandardScaler(inputCol="_measures", outputCol="_scaled", withMean=True),
        CountVectorizer(inputCol="_levels", outputCol="_one_hot"),
        VectorAssembler(inputCols=["_scaled", "_one_hot"], outputCol="features"),
    ]
    preprocessor = Pipeline(stages=stages).fit(_with_model_inputs(train_df))
    max_partition_rows = (
        MAX_TREE_TASK_ROWS if estimator.hasParam("maxDepth") else MAX_TASK_ROWS
    )
    input_df = _with_model_inputs(
        _repartition_if_oversized(train_df, max_partition_rows)
    )
    # Persist because estimators make many passes, and preprocessing a row costs far more than training on it.
    preprocessed_df = (
        preprocessor.transform(input_df)
        .select("features", estimator.getLabelCol())
        .persist()
    )
    try:
        return PipelineModel([*preprocessor.stages, estimator.fit(preprocessed_df)])
    finally:
        preprocessed_df.unpersist()


def apply_model(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add the model's output columns. Null and unseen feature values are accepted."""
    return model.transform(_with_model_inputs(orders))


def get_feature_contributions(model: PipelineModel) -> dict[str, Column]:
    """Return each feature's contribution to a linear model's score, up to a per-feature constant."""
    _, scaler, vectorizer, _, linear_model = model.stages
    weights = linear_model.coefficients.toArray().tolist()
    level_weights = map_from_arrays(
        lit(vectorizer.vocabulary), lit(weights[len(NUMERIC_FEATURES) :])
    )
    contributions = {
        name: null_to_zero(level_weights[level])
        for name, level in _categorical_levels().items()
    }
    for name, weight, stddev in zip(
        NUMERIC_FEATURES, weights, scaler.std.toArray().tolist()
    ):
        slope = weight / stddev if stddev else 0.0
        contributions[name] = (
            contributions.get(name, 0.0) + _log_transform(name) * slope
        )
    return contributions


def _repartition_if_oversized(df: DataFrame, max_partition_rows: int) -> DataFrame:
    """Repartition the DataFrame only if a partition exceeds ``max_partition_rows``."""
    partition_sizes = df.groupBy(spark_partition_id().alias("task")).count()
    total_rows, largest_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or largest_partition_rows <= max_partition_rows:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(total_rows / max_partition_rows), parallelism))


def _with_model_inputs(orders: DataFrame) -> DataFrame:
    log_features = {f"_log_{name}": _log_transform(name) for name in NUMERIC_FEATURES}
    return orders.withColumns(
        {**log_features, "_levels": array(*_categorical_levels().values())}
    )


def _log_transform(column_name: str) -> Column:
    """Log-transform a long-tailed numeric feature so that no single order dominates the fit."""
    return log1p(floor_at_zero(col(column_name)))


def _categorical_levels() -> dict[str, Column]:
    columns = {name: col(name) for name in CATEGORICAL_FEATURES}
    # Malformed states left after cleaning have unbounded cardinality, so they share one level. That
    # leaves about 700 possible levels in total, and each one seen in training gets its own weight.
    state = columns["customer_state"]
    columns["customer_state"] = when(~is_state_code(state), "malformed").otherwise(
        state
    )
    columns |= {name: isnull(name) for name in NULLABLE_NUMERIC_FEATURES}
    return {name: concat_ws("=", lit(name), column) for name, column in columns.items()}

"""Test that training rows per task are bounded regardless of input partitioning."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import spark_partition_id

from duecourse.plans.models import predictors


def test_tree_training_uses_all_rows_with_bounded_partition_size(spark, monkeypatch):
    partition_sizes = []
    original_fit = DecisionTreeClassifier.fit

    def fit_spy(estimator, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", fit_spy)
    feature_exprs = [f"id % 7 AS {name}" for name in predictors.NUMERIC_FEATURES]
    feature_exprs += [
        f"string(id % 3) AS {name}" for name in predictors.CATEGORICAL_FEATURES
    ]
    training_df = spark.range(0, 110_000, 1, 1).selectExpr(
        "id % 2 AS label", *feature_exprs
    )
    predictors.fit_model(training_df, DecisionTreeClassifier(maxDepth=1))
    assert sum(partition_sizes) == 110_000 and max(partition_sizes) <= 100_000

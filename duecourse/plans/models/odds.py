"""An interpretable baseline: late-delivery odds ratios for each numeric feature."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_samp, when

from duecourse.operators.profiling import numeric_columns
from duecourse.operators.reshape import explode_records, empty_frame
from duecourse.plans.features.store import get_or_build_features
from duecourse.plans.orders import LABEL_COL

# L2 regularization strength: loss = mean log loss + REG_PARAM * sum of squared coefficients.
REG_PARAM = 0.005


def compute_odds_ratios(features: DataFrame) -> DataFrame:
    """Return the ``odds_ratio`` for each numeric ``term`` (per standard deviation) and the intercept.

    Nulls are imputed with the column mean, and constant columns get a ratio of 1. The result is
    empty unless both classes are present, since no model can be fitted otherwise.
    """
    predictors = [name for name in numeric_columns(features) if name != LABEL_COL]
    columns = [col(name).cast("double") for name in predictors]
    stat_exprs = [array(avg(column), _stddev_or_null(column)) for column in columns]
    late_share, *column_stats = features.agg(avg(LABEL_COL), *stat_exprs).first()
    if late_share in (None, 0, 1):
        return empty_frame(features.sparkSession, "term string, odds_ratio double")

    z_scores = [
        _standardize(column, *stats) for column, stats in zip(columns, column_stats)
    ]
    train_df = features.select(
        array_to_vector(array(*z_scores)).alias("features"), LABEL_COL
    )
    # MLlib halves the L2 penalty. The tight tolerance avoids stopping short of the optimum.
    model = LogisticRegression(
        labelCol=LABEL_COL,
        regParam=2 * REG_PARAM,
        standardization=False,
        tol=1e-13,
        maxIter=500,
    ).fit(train_df)
    weights = {
        "intercept": model.intercept,
        **dict(zip(predictors, model.coefficients.toArray())),
    }
    records = [
        {"term": term, "odds_ratio": math.exp(weight)}
        for term, weight in weights.items()
    ]
    return features.sparkSession.range(1).select(explode_records(records))


def late_odds_ratios(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a regularized logistic regression on the full feature table and return its odds ratios."""
    return compute_odds_ratios(get_or_build_features(spark, source, output))


def _stddev_or_null(column: Column) -> Column:
    """Return the sample stddev, or null for a constant column, where rounding could make it nonzero."""
    return when(F.min(column) < F.max(column), stddev_samp(column))


def _standardize(column: Column, mean: float | None, stddev: float | None) -> Column:
    return coalesce((column - mean) / stddev, lit(0.0)) if stddev else lit(0.0)

"""Feature drift detection between a model's training orders and the orders it scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    when,
)

from duecourse.operators.profiling import numeric_columns, numeric_value_counts
from duecourse.operators.quantiles import quantiles_of_counts
from duecourse.operators.reshape import explode_records
from duecourse.plans.features.history import HISTORY_COLUMNS
from duecourse.plans.features.store import get_or_build_features
from duecourse.plans.features.training import TRAINING_CUTOFF, purchased_before

CATEGORICAL_FEATURES = ("customer_state", "product_category_bucket")
#: Excluded from drift checks, because two periods differ in their months by definition.
CALENDAR_FEATURE = "purchase_month"
#: By convention a PSI below 0.1 is stable, and one above this threshold calls for retraining.
RETRAIN_PSI_THRESHOLD = 0.25

_DECILES = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}
# Added to both counts of every bin, so that PSI stays finite when a bin is empty in one period.
_SMOOTHING = 0.5


def compute_psi(features: DataFrame, is_baseline: Column) -> DataFrame:
    """Compute each feature's population stability index (PSI) between baseline and other rows.

    Numeric features are binned at the baseline deciles, and categorical features by value. Nulls
    get their own bin, as does each value equal to a bin edge: otherwise a count that is nearly
    always 1 would share its bin with 0. The PSI is null unless both periods have orders.

    ``retrain`` is true when the PSI exceeds ``RETRAIN_PSI_THRESHOLD``. The three history features
    never trigger it, because they increase naturally as customer histories grow.
    """
    features = features.drop(CALENDAR_FEATURE)
    counts = numeric_value_counts(features.where(is_baseline))
    deciles = quantiles_of_counts(counts, ["column_name"], **_DECILES)
    edges = array_distinct(array(*[F.round(name, 6) for name in _DECILES]))
    edges_by_feature = dict(deciles.select("column_name", edges).collect())
    bins = {
        name: _assign_bin(col(name), edges_by_feature.get(name, []))
        for name in numeric_columns(features)
    }
    bins |= {name: col(name) for name in CATEGORICAL_FEATURES}

    feature_bins = explode_records(
        {"feature": name, "bin": bin_label} for name, bin_label in bins.items()
    )
    bin_counts = (
        features.select(is_baseline.alias("is_baseline"), feature_bins)
        .groupBy("feature", "bin")
        .agg(
            count_if("is_baseline").alias("old"),
            count_if(~col("is_baseline")).alias("new"),
        )
    )
    expected = col("old") + _SMOOTHING
    actual = col("new") + _SMOOTHING
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    psi_by_feature = bin_counts.groupBy("feature").agg(
        F.sum("old").alias("baseline_orders"),
        F.sum("new").alias("later_orders"),
        count("*").alias("bin_count"),
        when(least(F.sum("old"), F.sum("new")) > 0, psi).alias("stability_index"),
    )
    should_retrain = (col("stability_index") > RETRAIN_PSI_THRESHOLD) & ~col(
        "feature"
    ).isin(*HISTORY_COLUMNS)
    return psi_by_feature.withColumn("retrain", coalesce(should_retrain, lit(False)))


def feature_drift(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Report each feature's drift since the cutoff, and whether it calls for retraining."""
    return compute_psi(
        get_or_build_features(spark, source, output), purchased_before(cutoff)
    )


def _assign_bin(value: Column, edges: Sequence[float]) -> Column:
    bin_label = when(value.isNull(), None)
    for i, edge in enumerate(edges):
        bin_label = bin_label.when(value < edge, f"below {i}").when(
            value == edge, f"at {i}"
        )
    return bin_label.otherwise("above")

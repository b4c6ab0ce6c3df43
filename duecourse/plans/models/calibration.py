"""Probability calibration of the late-delivery model, by customer state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from duecourse.functions.amounts import bounded_mean, null_to_zero
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.training import TRAINING_CUTOFF
from duecourse.plans.models.risk import PROBABILITY_COL, train_and_score_orders
from duecourse.plans.orders import LABEL_COL, late_rate_aggregates
from duecourse.sources.workspace import materialize_step, resolve_output_folder

NUM_CALIBRATION_BINS = 10


def compute_calibration_bins(scored_orders: DataFrame) -> DataFrame:
    """Compare predicted and observed late rates per ``customer_state`` and probability bin.

    Empty bins have zero counts and nulls for all other metrics.
    """
    probability = col(PROBABILITY_COL)
    bin_index = least(
        floor(NUM_CALIBRATION_BINS * probability), lit(NUM_CALIBRATION_BINS - 1)
    ).cast("int")
    bin_stats = scored_orders.groupBy("customer_state", bin_index.alias("band")).agg(
        *late_rate_aggregates(),
        bounded_mean(probability).alias("mean_probability"),
        avg((probability - col(LABEL_COL)) ** 2).alias("brier_score"),
    )
    state_stats = bin_stats.groupBy("customer_state").agg(
        F.sum("order_count").alias("state_orders"),
        F.sum("late_orders").alias("state_late_orders"),
        map_from_entries(collect_list(struct("band", struct("*")))).alias("bands"),
    )

    def get_bin_metric(name: str) -> Column:
        return col("bands")[col("probability_band")][name]

    all_bins = explode(sequence(lit(0), lit(NUM_CALIBRATION_BINS - 1)))
    return state_stats.withColumn("probability_band", all_bins).select(
        "customer_state",
        "probability_band",
        "state_orders",
        "state_late_orders",
        null_to_zero(get_bin_metric("order_count")).alias("order_count"),
        null_to_zero(get_bin_metric("late_orders")).alias("late_orders"),
        get_bin_metric("mean_probability").alias("mean_probability"),
        get_bin_metric("late_rate").alias("observed_rate"),
        (get_bin_metric("late_rate") - get_bin_metric("mean_probability")).alias(
            "calibration_gap"
        ),
        get_bin_metric("brier_score").alias("brier_score"),
    )


def late_model_calibration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the late-delivery classifier and measure its calibration on orders from the cutoff on.

    A positive ``calibration_gap`` means that more orders were late than the model predicted.
    """
    tables = CleanTables.read(spark, source)
    output_folder = resolve_output_folder(spark, output)
    return materialize_step(
        spark,
        lambda: compute_calibration_bins(
            train_and_score_orders(tables, output_folder, cutoff)
        ),
    )

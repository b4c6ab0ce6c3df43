"""Out-of-time evaluation of late-delivery models: backtesting and model selection."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, greatest, lit, log, when

from duecourse.concurrency import run_in_parallel
from duecourse.functions.amounts import bounded_mean
from duecourse.functions.times import period_start
from duecourse.operators.joins import join_dimension, with_known_size
from duecourse.operators.reshape import (
    explode_records,
    conform_to_schema,
    empty_frame,
    labelled,
    union_all,
)
from duecourse.operators.sequences import with_row_number
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.training import (
    TRAINING_CUTOFF,
    UncappedOrders,
    outcome_known_before,
    purchased_before,
)
from duecourse.plans.models.risk import (
    PROBABILITY_COL,
    EstimatorFactory,
    RiskModel,
    logistic_regression,
)
from duecourse.plans.orders import LABEL_COL, PURCHASED_AT_COL, outcome_known_at
from duecourse.sources.workspace import (
    materialize,
    materialize_step,
    resolve_output_folder,
    scratch_scope,
)

VALIDATION_START = date(2023, 4, 1)

CANDIDATE_MODELS: Mapping[str, EstimatorFactory] = {
    "logistic_regression": logistic_regression,
    "shrunken_logistic_regression": partial(logistic_regression, prior_variance=0.05),
    "random_forest": lambda *_: RandomForestClassifier(
        labelCol=LABEL_COL, numTrees=30, maxDepth=7, minInstancesPerNode=10, seed=1
    ),
    "boosted_trees": lambda *_: GBTClassifier(
        labelCol=LABEL_COL,
        maxIter=15,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=10,
        seed=1,
    ),
}

BACKTEST_SCHEMA = (
    "quarter_start date, risk_decile int, training_orders bigint, quarter_late_orders bigint, "
    "order_count bigint, late_orders bigint, mean_probability double"
)
SELECTION_SCHEMA = (
    "model string, period string, selected boolean, training_orders bigint, order_count bigint, "
    "log_loss double, area_under_roc double"
)

_PROBABILITY_EPSILON = 1e-15


def risk_deciles(scores: DataFrame) -> DataFrame:
    """Rank each quarter's scored orders by risk and summarize each decile."""
    scores = materialize(scores)
    quarter_totals = scores.groupBy("quarter_start").agg(
        count("*").alias("scored"), F.sum(LABEL_COL).alias("quarter_late_orders")
    )
    ranked = with_row_number(
        scores, ["quarter_start"], [desc(PROBABILITY_COL), "order_id"], "place"
    )
    deciles = (
        join_dimension(
            ranked, with_known_size(quarter_totals), ["quarter_start"], census=scores
        )
        .withColumn("risk_decile", expr("1 + 10 * (place - 1) DIV scored"))
        .groupBy(
            "quarter_start", "risk_decile", "training_orders", "quarter_late_orders"
        )
        .agg(
            count("*").alias("order_count"),
            F.sum(LABEL_COL).alias("late_orders"),
            bounded_mean(col(PROBABILITY_COL)).alias("mean_probability"),
        )
    )
    return conform_to_schema(deciles, BACKTEST_SCHEMA)


def evaluate_model(model: RiskModel, orders: DataFrame) -> dict[str, float | None]:
    """Compute a model's log loss and ROC AUC on labelled orders. Undefined metrics are None."""
    scored_orders = model.score(orders)
    true_class_probability = when(col(LABEL_COL) == 1, col(PROBABILITY_COL)).otherwise(
        1 - col(PROBABILITY_COL)
    )
    loss = -log(greatest(true_class_probability, lit(_PROBABILITY_EPSILON)))
    order_count, late_count, log_loss = scored_orders.agg(
        count("*"), F.sum(LABEL_COL), avg(loss)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=PROBABILITY_COL, labelCol=LABEL_COL, numBins=0
    )
    return {
        "training_orders": model.training_orders,
        "order_count": order_count,
        "log_loss": log_loss,
        "area_under_roc": (
            evaluator.evaluate(scored_orders)
            if order_count and 0 < late_count < order_count
            else None
        ),
    }


def late_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Retrain at the start of each quarter and count that quarter's late orders per risk decile.

    Caps and model are refitted each time. Quarters before both classes were observed are skipped.
    """

    def score_quarter(uncapped: UncappedOrders, start: date) -> DataFrame:
        caps = uncapped.caps_before(start)
        end = (start + timedelta(days=92)).replace(day=1)
        features = uncapped.features(caps, until=end)
        model = RiskModel.fit(features.where(outcome_known_before(start)), caps)
        scores = model.score(features.where(~purchased_before(start)))
        scores = scores.select("order_id", LABEL_COL, PROBABILITY_COL)
        return labelled(
            scores, quarter_start=start, training_orders=model.training_orders
        )

    def run_backtest() -> DataFrame:
        uncapped = UncappedOrders.build(CleanTables.read(spark, source))
        quarters = _get_backtest_quarters(uncapped.orders)
        if not quarters:
            return empty_frame(spark, BACKTEST_SCHEMA)
        # Each quarter materializes the features affected by its caps, but retains only its scores.
        materialize_scores = partial(materialize_step, spark, score_quarter, uncapped)
        return risk_deciles(
            union_all(run_in_parallel(spark, materialize_scores, quarters))
        )

    return materialize_step(spark, run_backtest)


@scratch_scope()
def late_model_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    validation_start: date = VALIDATION_START,
    test_start: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Select the candidate with the lowest validation log loss, and test only that model.

    The best model is refitted on all data available before the test period and saved as
    ``selected_model``. Returns one row per model and evaluation period.
    """
    uncapped = UncappedOrders.build(CleanTables.read(spark, source))
    caps = uncapped.caps_before(validation_start)
    features = uncapped.features(caps, until=test_start)
    train_df = features.where(outcome_known_before(validation_start))
    validation_df = features.where(
        ~purchased_before(validation_start) & outcome_known_before(test_start)
    )

    def evaluate_candidate(
        estimator_factory: EstimatorFactory,
    ) -> dict[str, float | None]:
        return evaluate_model(
            RiskModel.fit(train_df, caps, estimator_factory), validation_df
        )

    validation_metrics = dict(
        zip(
            CANDIDATE_MODELS,
            run_in_parallel(spark, evaluate_candidate, CANDIDATE_MODELS.values()),
        )
    )
    best_name = min(
        validation_metrics, key=lambda name: validation_metrics[name]["log_loss"] or 0.0
    )

    caps = uncapped.caps_before(test_start)
    features = uncapped.features(caps)
    model = RiskModel.fit(
        features.where(outcome_known_before(test_start)),
        caps,
        CANDIDATE_MODELS[best_name],
    )
    model.publish(resolve_output_folder(spark, output) / "selected_model")
    test_metrics = evaluate_model(model, features.where(~purchased_before(test_start)))

    validation_results = [
        (name, "validation", metrics) for name, metrics in validation_metrics.items()
    ]
    records = [
        {"model": name, "period": period, "selected": name == best_name, **metrics}
        for name, period, metrics in [
            *validation_results,
            (best_name, "test", test_metrics),
        ]
    ]
    return conform_to_schema(
        spark.range(1).select(explode_records(records)), SELECTION_SCHEMA
    )


def _get_backtest_quarters(orders: DataFrame) -> list[date]:
    """Return the quarters that have purchases and start after both classes were observed."""
    first_seen = [
        row[1]
        for row in orders.groupBy(LABEL_COL).agg(F.min(outcome_known_at())).collect()
    ]
    if len(first_seen) < 2:
        return []
    quarters = (
        orders.select(period_start(col(PURCHASED_AT_COL), "quarter"))
        .distinct()
        .collect()
    )
    return sorted(start for (start,) in quarters if start > max(first_seen).date())

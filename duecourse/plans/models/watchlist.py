"""Rank open orders by late-delivery risk and explain their scores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    exp,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from duecourse.operators.sequences import with_row_number
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.store import (
    build_labelled_and_open_features,
    one_row_per_order,
)
from duecourse.plans.models.predictors import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    get_feature_contributions,
)
from duecourse.plans.models.risk import PROBABILITY_COL, RiskModel
from duecourse.plans.orders import LABEL_COL
from duecourse.sources.files import ClusterPath
from duecourse.sources.tables import Table
from duecourse.sources.workspace import materialize, resolve_output_folder

MODEL_NAME = "watchlist_model"
REASONS_PER_ORDER = 3


@dataclass(frozen=True)
class Watchlist:
    """A published ranking, with the model and feature rows used to produce it."""

    ranking: DataFrame
    model: RiskModel
    labelled: DataFrame
    open_orders: DataFrame


def publish_watchlist(
    tables: CleanTables, output: ClusterPath, retrain: bool = True
) -> Watchlist:
    """Rank the open orders using the saved model and its caps, and publish the ranking.

    If ``retrain`` is true, the caps and model are first refitted on all labelled orders and saved.
    """

    @cache
    def get_features(caps: Caps) -> DataFrame:
        return materialize(build_labelled_and_open_features(tables, caps))

    if retrain:
        caps = Caps.fit(tables.stored_items)
        RiskModel.fit(get_features(caps).where(isnotnull(LABEL_COL)), caps).publish(
            output / MODEL_NAME
        )
    model = RiskModel.load(output / MODEL_NAME)
    labelled_orders = get_features(model.caps).where(isnotnull(LABEL_COL))
    open_orders = get_features(model.caps).where(isnull(LABEL_COL))
    scores = model.score(open_orders).select(
        "order_id", "customer_state", PROBABILITY_COL
    )
    ranking = with_row_number(
        scores, [], [desc(PROBABILITY_COL), "order_id"], "risk_rank"
    )
    stored_ranking = Table(output / "watchlist", ["order_id"]).replace(
        ranking, one_row_per_order
    )
    return Watchlist(stored_ranking, model, labelled_orders, open_orders)


def explain_risks(
    model: RiskModel, labelled_orders: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the features that most increase each order's odds relative to the average labelled order.

    The model is linear in log-odds, so the attribution is exact: ``odds_multiplier`` is the factor by
    which a feature's value multiplies the odds. Orders with no factor above 1 get one null-reason row.
    """
    feature_names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    contributions = (
        dict.fromkeys(feature_names, lit(0.0))
        if model.fitted is None
        else get_feature_contributions(model.fitted)
    )
    baseline = labelled_orders.agg(
        *[avg(contributions[name]).alias(name) for name in feature_names]
    ).first()
    effects = [
        struct(
            exp(contributions[name] - (baseline[name] or 0.0)).alias("odds_multiplier"),
            lit(name).alias("feature"),
            col(name).cast("string").alias("feature_value"),
        )
        for name in feature_names
    ]
    top_effects = F.slice(sort_array(array(*effects), asc=False), 1, REASONS_PER_ORDER)
    risk_factors = F.filter(top_effects, lambda effect: effect["odds_multiplier"] > 1)
    return orders.select(
        "order_id", posexplode_outer(risk_factors).alias("place", "reason")
    ).select(
        "order_id",
        (col("place") + 1).alias("reason_rank"),
        "reason.feature",
        "reason.feature_value",
        "reason.odds_multiplier",
    )


def open_order_watchlist(
    spark: SparkSession, source: str, output: str | None = None, retrain: bool = True
) -> DataFrame:
    """Score all open orders and publish ``watchlist``, ranked by descending risk.

    If ``retrain`` is false, the model and caps saved in ``output`` by a previous run are used.
    """
    tables = CleanTables.read(spark, source)
    return publish_watchlist(
        tables, resolve_output_folder(spark, output), retrain
    ).ranking


def late_risk_explanations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the watchlist and return the top three risk factors for each order on it."""
    watchlist = publish_watchlist(
        CleanTables.read(spark, source), resolve_output_folder(spark, output)
    )
    reasons = explain_risks(watchlist.model, watchlist.labelled, watchlist.open_orders)
    return watchlist.ranking.select("order_id", "risk_rank", PROBABILITY_COL).join(
        reasons, "order_id"
    )

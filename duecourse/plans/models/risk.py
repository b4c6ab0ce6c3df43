"""The late-delivery model, saved together with the metadata needed for scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from duecourse.plans.cleaning.tables import CleanTables
from duecourse.plans.features.caps import Caps
from duecourse.plans.features.training import (
    TRAINING_CUTOFF,
    UncappedOrders,
    outcome_known_before,
    purchased_before,
)
from duecourse.plans.models.predictors import apply_model, fit_model
from duecourse.plans.orders import LABEL_COL
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset
from duecourse.sources.workspace import materialize_step, resolve_output_folder

PROBABILITY_COL = "late_probability"

EstimatorFactory = Callable[[int, float], Estimator]
"""Creates a classifier from the number of training orders and the share that were late."""


def logistic_regression(
    orders: int, late_share: float, prior_variance: float = 1.0
) -> Estimator:
    """Create a logistic regression with an approximate Gaussian prior that shrinks only rare levels.

    It uses iteratively reweighted least squares (IRLS), which converges in about ten passes over
    the data where gradient methods need hundreds. That solver scales the penalty by the summed
    label variance, hence the division.
    """
    reg_param = 1 / (prior_variance * orders * late_share * (1 - late_share))
    return GeneralizedLinearRegression(
        family="binomial", labelCol=LABEL_COL, regParam=reg_param
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted model and the caps applied to its training amounts."""

    caps: Caps
    training_orders: int
    late_share: float
    fitted: PipelineModel | None
    """None if the training set lacked either class; every order is then scored as ``late_share``."""

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        caps: Caps,
        estimator_factory: EstimatorFactory = logistic_regression,
    ) -> RiskModel:
        """Fit the model on labelled feature rows, which are scanned several times."""
        order_count, late_share = train_df.agg(count("*"), avg(LABEL_COL)).first()
        late_share = late_share or 0.0
        pipeline_model = (
            fit_model(train_df, estimator_factory(order_count, late_share))
            if 0 < late_share < 1
            else None
        )
        return cls(caps, order_count, late_share, pipeline_model)

    @classmethod
    def load(cls, model_path: ClusterPath) -> RiskModel:
        """Load the currently published model from ``model_path``."""
        version = VersionedDataset(model_path).current()
        metadata = version.properties
        pipeline_model = (
            PipelineModel.load((model_path / version.folders[0]).uri)
            if version.folders
            else None
        )
        return cls(
            Caps.from_json(metadata["caps"]),
            metadata["orders"],
            metadata["late_share"],
            pipeline_model,
        )

    def publish(self, model_path: ClusterPath) -> None:
        """Commit the model and its caps together, replacing the previous version."""
        dataset = VersionedDataset(model_path)
        previous_version = dataset.latest()
        folders = []
        if self.fitted is not None:
            folders.append(previous_version.next_folder())
            self.fitted.save((model_path / folders[0]).uri)
        metadata = {"orders": self.training_orders, "late_share": self.late_share}
        dataset.commit(
            previous_version, folders, {"caps": self.caps.to_json(), **metadata}
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``late_probability`` to feature rows that were built with this model's caps."""
        if self.fitted is None:
            return orders.withColumn(PROBABILITY_COL, lit(self.late_share))
        if isinstance(self.fitted.stages[-1], ProbabilisticClassificationModel):
            late_probability = vector_to_array(col("probability"))[1]
        else:
            late_probability = col("prediction")
        return apply_model(self.fitted, orders).select(
            *orders.columns, late_probability.alias(PROBABILITY_COL)
        )


def train_and_score_orders(
    tables: CleanTables, output: ClusterPath, cutoff: date
) -> DataFrame:
    """Train on data available at the cutoff, save ``late_model``, and score all later orders."""
    uncapped = UncappedOrders.build(tables)
    caps = uncapped.caps_before(cutoff)
    features = uncapped.features(caps)
    model_path = output / "late_model"
    RiskModel.fit(features.where(outcome_known_before(cutoff)), caps).publish(
        model_path
    )
    return RiskModel.load(model_path).score(features.where(~purchased_before(cutoff)))


def late_delivery_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on data available at the cutoff, save ``late_model``, and score later orders with it.

    Caps, preprocessing and model are fitted on pre-cutoff data only. Scores include the true label.
    """
    tables = CleanTables.read(spark, source)
    output_folder = resolve_output_folder(spark, output)
    columns = ["order_id", LABEL_COL, PROBABILITY_COL]
    return materialize_step(
        spark, lambda: train_and_score_orders(tables, output_folder, cutoff)[columns]
    )

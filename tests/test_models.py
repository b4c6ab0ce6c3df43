"""Evaluate the models on held-out orders and check for data leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from duecourse.plans.features.caps import Caps
from duecourse.plans.features.store import FEATURE_TYPES
from duecourse.plans.models import evaluation
from duecourse.plans.models.calibration import (
    compute_calibration_bins,
    late_model_calibration,
)
from duecourse.plans.models.evaluation import (
    evaluate_model,
    late_model_backtest,
    late_model_selection,
)
from duecourse.plans.models.odds import late_odds_ratios
from duecourse.plans.models.predictors import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from duecourse.plans.models.promises import delivery_promise_model
from duecourse.plans.models.risk import RiskModel, late_delivery_classifier
from duecourse.plans.models.watchlist import (
    late_risk_explanations,
    open_order_watchlist,
)
from duecourse.plans.orders import (
    DELIVERED,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from duecourse.sources.schemas import (
    CUSTOMERS,
    FEATURE_INPUT_TABLES,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from duecourse.sources.tables import Table
from duecourse.sources.workspace import get_shared_folder
from tests.comparison import assert_same_rows, get_definition_rows
from tests.sources import make_item, make_order, write_source

CUTOFF = datetime(2023, 7, 1)


def column(rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(margins) + 1) / 2))


def log_loss(labels: np.ndarray, probabilities) -> float:
    return float(
        -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))
    )


def filter_known_before(orders, cutoff: datetime) -> list[dict]:
    return [
        row for row in orders if max(row[PURCHASED_AT_COL], row[DELIVERED]) < cutoff
    ]


@pytest.fixture(scope="module")
def orders(sample) -> list[dict]:
    return sorted(
        get_definition_rows(sample, "modelled_orders"), key=lambda row: row["order_id"]
    )


@pytest.fixture(scope="module")
def later_orders(orders) -> list[dict]:
    return [row for row in orders if row[PURCHASED_AT_COL] >= CUTOFF]


@pytest.fixture(scope="module")
def only_late(tmp_path_factory) -> str:
    """Write a source with one late training order, one late held-out order and one open order."""
    tables = {
        ORDERS: [
            make_order(
                "old", "c", "delivered", "2023-01-01", "2023-01-11", "2023-01-05"
            ),
            make_order(
                "new", "c", "delivered", "2023-08-01", "2023-08-09", "2023-08-05"
            ),
            make_order("open", "c", "shipped", "2023-09-01", None, "2023-09-05"),
        ],
        ITEMS: [
            make_item(order_id, 1, "p", "s", 1) for order_id in ("old", "new", "open")
        ],
        CUSTOMERS: [("c", None, None, None, None)],
        PRODUCTS: [("p", None, None, None, None, None)],
        SELLERS: [("s", None, None, None)],
    }
    return write_source(tmp_path_factory.mktemp("only_late"), tables)


def test_classifier_outperforms_both_baselines(
    spark, sample, orders, later_orders, folder
):
    predictions = (
        late_delivery_classifier(spark, sample, folder.uri)
        .orderBy("order_id")
        .collect()
    )
    assert [row.order_id for row in predictions] == [
        row["order_id"] for row in later_orders
    ]
    labels = column(later_orders, LABEL_COL)
    probabilities = column(predictions, "late_probability")
    baseline_auc = area_under_roc(
        labels, -column(later_orders, "promised_delivery_days")
    )
    assert area_under_roc(labels, probabilities) > baseline_auc + 0.1
    training_rows = filter_known_before(orders, CUTOFF)
    assert log_loss(labels, probabilities) < log_loss(
        labels, column(training_rows, LABEL_COL).mean()
    )

    saved_model = RiskModel.load(folder / "late_model")
    assert saved_model.training_orders == len(training_rows)
    assert (
        saved_model.caps.price
        == get_definition_rows(sample, "features_with_training_caps")[0]["price_cap"]
    )


@pytest.mark.parametrize(
    "job, truth, prediction",
    [
        (late_delivery_classifier, LABEL_COL, "late_probability"),
        (delivery_promise_model, "actual_days", "suggested_days"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, small_sample, tmp_path, job, truth, prediction
):
    tables = {
        name: pq.read_table(f"{small_sample}/{name}.parquet").to_pylist()
        for name in FEATURE_INPUT_TABLES
    }
    for row in tables[ORDERS]:
        if row[PURCHASED_AT_COL] and row[DELIVERED] and row[PURCHASED_AT_COL] >= CUTOFF:
            row[DELIVERED] += timedelta(days=60)
    delayed_tables = {
        name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
    }
    before, after = (
        job(spark, source).orderBy("order_id").collect()
        for source in (small_sample, write_source(tmp_path, delayed_tables))
    )
    assert column(after, truth).mean() > column(before, truth).mean()
    assert column(after, prediction) == pytest.approx(
        column(before, prediction), rel=1e-9
    )


def test_backtest_ranks_each_quarter_and_cleans_up_scratch_tables(
    spark, sample, orders, monkeypatch
):
    def count_scratch_tables() -> int:
        return len(
            list(
                Path(get_shared_folder(spark).uri.removeprefix("file:")).glob(
                    "*/scratch-*"
                )
            )
        )

    def risk_deciles_spy(scores_df, original_risk_deciles=evaluation.risk_deciles):
        scratch_counts.append(count_scratch_tables())
        return original_risk_deciles(scores_df)

    scratch_counts = [count_scratch_tables()]
    monkeypatch.setattr(evaluation, "risk_deciles", risk_deciles_spy)
    deciles = late_model_backtest(spark, sample).orderBy("risk_decile").collect()
    num_shared_inputs = 5
    num_quarters = len({row.quarter_start for row in deciles})
    num_results = 1
    assert (
        scratch_counts[1] - scratch_counts[0]
        == num_shared_inputs + num_quarters + num_results
    )
    assert count_scratch_tables() - scratch_counts[0] == num_results

    labels_by_quarter = defaultdict(list)
    deciles_by_quarter = defaultdict(list)
    for row in orders:
        purchased = row[PURCHASED_AT_COL]
        labels_by_quarter[
            datetime(purchased.year, (purchased.month - 1) // 3 * 3 + 1, 1)
        ].append(row[LABEL_COL])
    for row in deciles:
        deciles_by_quarter[
            datetime.combine(row.quarter_start, datetime.min.time())
        ].append(row)

    assert sorted(deciles_by_quarter) == sorted(labels_by_quarter)[1:]
    for quarter_start, rows in deciles_by_quarter.items():
        num_orders = len(labels_by_quarter[quarter_start])
        num_late = sum(labels_by_quarter[quarter_start])
        assert [row.order_count for row in rows] == list(
            np.bincount(10 * np.arange(num_orders) // num_orders)
        )
        assert (
            sum(row.late_orders for row in rows)
            == rows[0].quarter_late_orders
            == num_late
        )
        assert rows[0].training_orders == len(
            filter_known_before(orders, quarter_start)
        )
        assert all(np.diff(column(rows, "mean_probability")) <= 0)
    top_deciles = [row for row in deciles if row.risk_decile == 1]
    top_decile_late_rate = (
        column(top_deciles, "late_orders").sum()
        / column(top_deciles, "order_count").sum()
    )
    assert top_decile_late_rate > 2 * column(orders, LABEL_COL).mean()


def test_vocabulary_includes_all_states_and_groups_malformed_values(spark):
    state_expr = "IF(id < 900, concat(chr(65 + id % 300 DIV 26), chr(65 + id % 300 % 26)), STRING(id))"
    feature_exprs = [
        f"id % 7 AS {name}" for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES[1:])
    ]
    training_df = spark.range(1200).selectExpr(
        f"{state_expr} AS customer_state",
        *feature_exprs,
        f"INT(id % 11 < 3) AS {LABEL_COL}",
    )
    vocabulary = RiskModel.fit(training_df, Caps()).fitted.stages[2].vocabulary
    states = [term for term in vocabulary if term.startswith("customer_state=")]
    assert len(states) == 301 and "customer_state=malformed" in states


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    scored_df = spark.range(1, 6001).selectExpr(
        "id / 6001 AS late_probability",
        f"INT(pmod(hash(id), 9000) < id) AS {LABEL_COL}",
    )
    stub_model = SimpleNamespace(score=lambda orders: orders, training_orders=0)
    rows = scored_df.collect()
    expected = area_under_roc(column(rows, LABEL_COL), column(rows, "late_probability"))
    assert evaluate_model(stub_model, scored_df)["area_under_roc"] == pytest.approx(
        expected, abs=1e-12
    )


def test_calibration_bins_match_hand_computed_values(spark):
    scored_df = spark.createDataFrame(
        [("AA", 0.1, 0), ("AA", 0.15, 1), ("AA", 1.0, 1), (None, 0.0, 0)],
        f"customer_state string, late_probability double, {LABEL_COL} int",
    )
    bins = compute_calibration_bins(scored_df).collect()
    assert len(bins) == 20 and ("AA", 0, 3, 2, 0, 0, None, None, None, None) in bins
    assert_same_rows(
        [row for row in bins if row.order_count],
        [
            ("AA", 1, 3, 2, 2, 1, 0.125, 0.5, 0.375, (0.01 + 0.7225) / 2),
            ("AA", 9, 3, 2, 1, 1, 1.0, 1.0, 0.0, 0.0),
            (None, 0, 1, 0, 1, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_calibration_brier_score_beats_base_rate(spark, sample, orders, later_orders):
    bins = late_model_calibration(spark, sample).where("order_count > 0").collect()
    bin_sizes = column(bins, "order_count")
    base_rate = column(filter_known_before(orders, CUTOFF), LABEL_COL).mean()
    baseline_brier_score = np.mean((column(later_orders, LABEL_COL) - base_rate) ** 2)
    assert bin_sizes.sum() == len(later_orders)
    assert (
        np.average(column(bins, "brier_score"), weights=bin_sizes)
        < baseline_brier_score
    )


def test_only_best_candidate_is_evaluated_on_test_set(spark, small_sample, folder):
    results = late_model_selection(spark, small_sample, folder.uri).collect()
    validation_results = [row for row in results if row.period == "validation"]
    (test_result,) = [row for row in results if row.period == "test"]
    best_result = min(validation_results, key=lambda row: row.log_loss)
    assert [row.model for row in results if row.selected] == [
        best_result.model,
        test_result.model,
    ]
    assert len(validation_results) == 4 and test_result.area_under_roc > 0.5
    saved_model = RiskModel.load(folder / "selected_model")
    assert (
        saved_model.training_orders
        == test_result.training_orders
        > best_result.training_orders
    )


def test_watchlist_predicts_and_explains_late_deliveries(spark, sample, folder):
    explanations = (
        late_risk_explanations(spark, sample, folder.uri)
        .orderBy("reason_rank")
        .collect()
    )
    watchlist = Table(folder / "watchlist").read().orderBy("risk_rank").collect()
    open_orders = {
        row["order_id"]: row
        for row in get_definition_rows(sample, "open_order_features")
    }
    assert (
        {row.order_id for row in watchlist}
        == {row.order_id for row in explanations}
        == set(open_orders)
    )
    assert [row.risk_rank for row in watchlist] == list(range(1, len(open_orders) + 1))
    assert watchlist == sorted(
        watchlist, key=lambda row: (-row.late_probability, row.order_id)
    )

    is_late_by_order = {
        row["order_id"]: row[DELIVERED] > row[ESTIMATED_DELIVERY_COL]
        for row in get_definition_rows(sample, "upsert_order_updates")
        if row["order_status"] == "delivered"
        and row[DELIVERED]
        and row[ESTIMATED_DELIVERY_COL]
    }
    delivered_rows = [row for row in watchlist if row.order_id in is_late_by_order]
    labels = np.array([is_late_by_order[row.order_id] for row in delivered_rows])
    assert area_under_roc(labels, column(delivered_rows, "late_probability")) > 0.65

    for entry in watchlist:
        multipliers = [
            row.odds_multiplier
            for row in explanations
            if row.order_id == entry.order_id
        ]
        assert (
            len(multipliers) <= 3
            and multipliers == sorted(multipliers, reverse=True)
            and multipliers[-1] > 1
        )
    feature_name = "promised_delivery_days"
    reported_values = [
        float(row.feature_value) for row in explanations if row.feature == feature_name
    ]
    assert reported_values and max(reported_values) < np.mean(
        column(open_orders.values(), feature_name)
    )


def test_saved_model_scores_unseen_values(spark, awkward, only_late, folder):
    open_order_watchlist(spark, awkward, folder.uri)
    (entry,) = open_order_watchlist(
        spark, only_late, folder.uri, retrain=False
    ).collect()
    assert entry.order_id == "open" and 0 < entry.late_probability < 1
    assert Table(folder / "watchlist").read().collect() == [entry]


def test_suggested_delivery_days_cover_90_percent_of_orders(
    spark, sample, orders, later_orders
):
    rows = delivery_promise_model(spark, sample).collect()
    actual = column(rows, "actual_days")
    suggested = column(rows, "suggested_days")
    assert len(rows) == len(later_orders) and 0.85 < np.mean(actual <= suggested) < 0.95

    def pinball_loss(predicted) -> float:
        return np.mean(
            np.maximum(0.9 * (actual - predicted), 0.1 * (predicted - actual))
        )

    durations = [
        row[DELIVERED] - row[PURCHASED_AT_COL]
        for row in filter_known_before(orders, CUTOFF)
    ]
    assert pinball_loss(suggested) < pinball_loss(
        np.quantile([d / timedelta(days=1) for d in durations], 0.9)
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_odds_ratios_match_newton_raphson_solution(spark, request, source):
    source = request.getfixturevalue(source)
    features = get_definition_rows(source, "feature_store")
    numeric_columns = [
        name
        for name, dtype in FEATURE_TYPES.items()
        if "int" in dtype or "decimal" in dtype
    ]
    feature_names = [name for name in numeric_columns if name != LABEL_COL]
    values = np.column_stack([column(features, name) for name in feature_names])
    z_scores = np.nan_to_num(
        (values - np.nanmean(values, 0)) / np.nanstd(values, 0, ddof=1)
    )
    design_matrix = np.column_stack([z_scores, np.ones(len(features))])
    l2_penalty = np.diag([0.01] * 16 + [0]) * len(features)
    weights = np.zeros(17)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - column(features, LABEL_COL))
            + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + l2_penalty,
            gradient,
        )
    expected = dict(zip([*feature_names, "intercept"], np.exp(weights)))
    assert dict(late_odds_ratios(spark, source).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_single_class_training_data_falls_back_to_base_rate(spark, only_late):
    assert late_delivery_classifier(spark, only_late).collect() == [("new", 1, 1.0)]
    assert open_order_watchlist(spark, only_late).collect() == [("open", None, 1.0, 1)]
    assert late_odds_ratios(spark, only_late).isEmpty()
    assert late_model_backtest(spark, only_late).isEmpty()
    assert delivery_promise_model(spark, only_late).collect() == [
        ("new", 8, pytest.approx(10))
    ]


def test_empty_validation_set_selects_logistic_regression(spark, only_late):
    (test_result,) = (
        late_model_selection(spark, only_late).where("period = 'test'").collect()
    )
    assert (
        test_result.model == "logistic_regression"
        and test_result.area_under_roc is None
    )


@pytest.mark.parametrize("job", [late_risk_explanations, delivery_promise_model])
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()

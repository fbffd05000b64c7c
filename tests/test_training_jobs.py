"""Comparing, recording and registering models, with a small search grid, and retraining from the raw log."""

from __future__ import annotations

from threading import Barrier

import pytest

from riskforge.operators import evaluation as ev
from riskforge.operators import training as tr
from riskforge.plans import models, retraining
from riskforge.plans.customer_features import build_customer_features
from riskforge.plans.customers import read_labeled
from riskforge.sources.workspace import current_location

GRID = [{"num_trees": 20, "max_depth": 5, "min_split": 2, "min_leaf": leaf} for leaf in (4, 1)]
METRICS = models.METRICS


@pytest.fixture(scope="module")
def compared(spark, sf001):
    return {r.model: r for r in models.train_and_select(spark, sf001, GRID).collect()}


def test_four_models_clear_the_floor_and_one_wins(compared):
    assert set(compared) == {"logistic_regression", "random_forest", "random_forest_tuned", "xgboost"}
    assert all(r.roc_auc >= 0.85 and 0 <= r[m] <= 1 for r in compared.values() for m in METRICS)
    winner, = (r for r in compared.values() if r.is_best)
    assert winner.roc_auc == max(r.roc_auc for r in compared.values())


def test_all_models_predict_the_same_held_out_customers(spark, sf0001):
    predicted = models.predict_holdout(spark, sf0001, GRID[:1])
    held_out = {}
    for r in predicted.collect():
        assert 0 <= r.probability <= 1 and r.predicted == int(r.probability > 0.5)
        held_out.setdefault(r.model, []).append(r.CustomerId)
    assert len(held_out) == 4 and len({tuple(sorted(c)) for c in held_out.values()}) == 1
    assert all(r.roc_auc > 0.5 for r in ev.roc_auc(predicted).collect())


def test_models_are_trained_side_by_side(spark, sf0001, monkeypatch):
    all_started = Barrier(4, timeout=60)
    for fit in ("fit_logistic", "fit_forest", "fit_tuned_forest", "fit_boosted"):
        monkeypatch.setattr(models.TrainingRun, fit, lambda run, *points: all_started.wait())
    models._train_all(spark, sf0001, "side_by_side", None)


def test_search_returns_the_best_point_of_the_grid(spark, sf0001):
    row = models.tune_forest(spark, sf0001, GRID).first()
    assert (row.num_trees, row.max_depth, row.min_split) == (20, 5, 2) and row.min_leaf in (1, 4)
    assert 0.5 < row.cv_roc_auc <= 1 and 0 <= row.roc_auc <= 1
    assert len(tr.forest_grid_points()) == 27


def test_retraining_finds_its_own_label(spark, sf001, tmp_path):
    bundle = models.current_bundle(spark, sf001)
    got = retraining.retrain_from_transactions(spark, sf001, str(tmp_path)).collect()
    customers = {r.CustomerId for r in build_customer_features(spark, sf001).select("CustomerId").collect()}
    assert len(got) == len(customers) and {r.CustomerId for r in got} == customers
    assert {r.is_high_risk for r in got} == {0, 1} and all(r.confidence >= 0.5 for r in got)
    assert sum((r.risk_label == "High Risk") == bool(r.is_high_risk) for r in got) >= 0.9 * len(got)
    assert models.current_bundle(spark, sf001) == bundle

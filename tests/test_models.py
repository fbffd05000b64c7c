"""Model laws: metric ranges and floors, the bundle's round trip, and the scoring laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from riskforge.operators.training import class_one_probability, random_forest, tune_forest
from riskforge.plans import models, scoring

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


@pytest.mark.parametrize("job,floor", [("train_logistic", 0.8), ("train_forest", 0.85)])
def test_hold_out_metrics_are_in_range_and_clear_the_floor(spark, sf001, job, floor):
    row = getattr(models, job)(spark, sf001).first()
    for m in METRICS:
        assert 0.0 <= row[m] <= 1.0
    assert row["roc_auc"] >= floor


def test_forests_do_not_walk_every_tree_from_its_root_at_each_level():
    assert random_forest().getCacheNodeIds()


@pytest.fixture(scope="module")
def noisy_rows(spark):
    """Made-up rows whose label follows two of four columns, with every seventh label turned."""
    columns = [((F.hash("id", F.lit(c)) % 100) / 10).alias(c) for c in "abcd"]
    rows = spark.range(600).select("id", *columns).withColumn("label", ((F.col("a") + F.col("b") > 0) != (F.col("id") % 7 == 0)).cast("double"))
    rows = rows.select("*", F.lit(1.0).alias("weight"), (F.col("id") % 5).cast("int").alias("fold"))
    return VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(rows).coalesce(1).persist()


def test_search_grows_one_forest_per_fold_and_leaf_minimum(noisy_rows, tmp_path, monkeypatch):
    fits, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, rows: fits.append(self.getNumTrees()) or fit(self, rows))
    points = [{"num_trees": n, "max_depth": d, "min_split": 2, "min_leaf": leaf} for n in (3, 6) for d in (2, None) for leaf in (1, 4)]
    best, scored = tune_forest(noisy_rows, str(tmp_path / "search"), points)
    assert fits[:-1] == [6] * 10 and best.getNumTrees == fits[-1]
    assert [{k: v for k, v in p.items() if k != "cv_roc_auc"} for p in scored] == points
    assert all(0.6 < p["cv_roc_auc"] <= 1 for p in scored)

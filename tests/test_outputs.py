"""Published outputs, the label's backtest, and drift between training and requests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskforge.operators.drift import distribution_distance
from riskforge.plans import customer_features, models, outputs
from riskforge.sources import workspace
from riskforge.sources.tables import with_event_time


def test_latest_published_copy_is_current(spark, tmp_path):
    base = str(tmp_path)
    assert workspace.current_location(spark, "/data", "t", base) is None
    workspace.publish(spark, "/data", {"t": ("first", 1, 1), "u": ("other", 2, 1)}, base)
    workspace.publish(spark, "/data/", {"t": ("second", 3, 1)}, base)
    workspace.publish(spark, "/elsewhere", {"t": ("third", 4, 1)}, base)
    got = {r.output: (r.location, r.row_count) for r in workspace.current_outputs(spark, "/data", base).collect()}
    assert got == {"t": ("second", 3), "u": ("other", 2)}


def test_current_outputs_open_and_hold_what_they_say(spark, sf0001):
    rows = {r.output: r for r in outputs.current_outputs(spark, sf0001).collect()}
    assert set(rows) == {"customer_features", "customer_features_with_target", "random_forest_model"}
    bundle = rows.pop("random_forest_model")
    assert len(PipelineModel.load(bundle.location).stages[0].getInputCols()) == bundle.column_count
    for row in rows.values():
        table = spark.read.parquet(row.location)
        assert (table.count(), len(table.columns)) == (row.row_count, row.column_count)
    assert models.current_bundle(spark, sf0001) == bundle.location
    _, newer = models.fit_and_save_bundle(spark, sf0001)
    assert models.current_bundle(spark, sf0001) == newer != bundle.location


def test_backtest_covers_early_customers(spark, sf001, tmp_path):
    got = customer_features.label_backtest(spark, sf001, str(tmp_path)).toPandas()
    log = with_event_time(spark.read.parquet(f"{sf001}/txn_log.parquet")).where("CustomerId is not null")
    cut = F.lit("2023-05-01T00:00:00Z").cast("timestamp")
    early = {r[0] for r in log.where(F.col("event_time") < cut).select("CustomerId").distinct().collect()}
    later = log.where((F.col("event_time") >= cut) & F.col("CustomerId").isin(*early)).count()
    assert set(got.CustomerId) == early and len(got) == len(early)
    assert got.later_transactions.sum() == later
    share = (got.later_transactions > 0).groupby(got.is_high_risk).mean()
    assert share[1] < share[0]


def test_distance_matches_a_direct_count(spark, tmp_path):
    left = [(1.0, None, 5.0), (2.0, float("nan"), 5.0), (3.0, None, 5.0), (4.0, None, 5.0)]
    right = [(3.0, 1.0, 5.0), (4.0, 1.0, 5.0), (5.0, 1.0, 5.0), (6.0, 1.0, 5.0)]
    frames = [spark.createDataFrame(rows, "a double, b double, c double") for rows in (left, right)]
    got = {r[0]: tuple(r)[1:] for r in distribution_distance(*frames, ["a", "b", "c"], str(tmp_path / "s")).collect()}
    assert got == {"a": (4, 4, 0.5), "b": (0, 4, None), "c": (4, 4, 0.0)}

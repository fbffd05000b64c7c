"""Running totals and the histories built on them, against plain Python over small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from riskforge.operators.features import customer_aggregate, fit_snapshot_micros
from riskforge.operators.labels import fit_label_model, high_risk_label, label_with
from riskforge.plans import labelling, transactions
from tests.conftest import assert_frames_match, spark_pandas

START = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module")
def moments():
    """Gaps of exactly an hour, a day and a week, ties, a microsecond more, missing values, and customers that differ in a blank."""
    tick = dt.timedelta(microseconds=1)
    offsets = [0 * HOUR, HOUR, HOUR, HOUR + tick, DAY, DAY + HOUR, 7 * DAY, 8 * DAY, 15 * DAY + HOUR, 22 * DAY + HOUR, 29 * DAY + HOUR + tick]
    rows = [(f"T{c}{i}", c, START + o, [10.1, None, -3.0, 0.2][i % 4]) for c in ("C1", "C1 ") for i, o in enumerate(offsets)]
    busy = [(f"B{i}", "busy", START + i * 7 * dt.timedelta(minutes=1), float(i % 5)) for i in range(600)]
    return rows + busy + [("N1", None, START, 1.0), ("N2", "C1", None, 1.0)]


@pytest.fixture(scope="module")
def clean(spark, moments):
    return spark.createDataFrame(moments, "TransactionId string, CustomerId string, event_time timestamp, Amount double").persist()


def by_customer(moments):
    found = defaultdict(list)
    for name, customer, time, amount in moments:
        if customer and time:
            found[customer].append((time, name, amount))
    return found


def test_saved_label_model_gives_the_same_labels(spark, sf001, tmp_path):
    labeled = spark.read.parquet(f"{sf001}/labeled_customers.parquet").drop("is_high_risk")
    model = fit_label_model(labeled)
    model.write().save(str(tmp_path / "m"))
    want, _ = high_risk_label(labeled)
    columns = ["CustomerId", "cluster", "distance", "is_high_risk"]
    again = label_with(type(model).load(str(tmp_path / "m")), labeled).select(*columns)
    assert_frames_match(spark_pandas(again), spark_pandas(want.select(*columns)), ["CustomerId"], rel=1e-6, abs_=1e-9)
    # A row alone gets the label it has among all others, and odd values take the saved medians.
    few = spark.createDataFrame([("a", float("inf"), None, float("nan")), ("b", 170.0, 1.0, 5.0)], "CustomerId string, recency double, frequency double, monetary double")
    got = {r.CustomerId: r for r in label_with(model, few).collect()}
    assert got["b"].is_high_risk == 1 and got["a"].cluster is not None


def test_clusters_from_log_columns_only(spark, sf0001):
    """Without frequency and monetary, their logarithms stand in."""
    labeled = spark.read.parquet(f"{sf0001}/labeled_customers.parquet").select("CustomerId", "recency", "frequency_log", "monetary_log")
    got = spark_pandas(label_with(fit_label_model(labeled, starts=2), labeled))
    assert set(got.is_high_risk) == {0, 1} and len(got) == labeled.count() and list(got.columns[:4]) == labeled.columns


def test_new_customers_are_labelled_by_the_saved_model(spark, sf0001):
    got = spark_pandas(labelling.label_new_customers(spark, sf0001))
    assert len(got) == transactions.rfm_features(spark, sf0001).count() and set(got.is_high_risk) == {0, 1}
    model = labelling.current_label_model(spark, sf0001)
    assert model.stages[-1].getOrDefault("centres") == labelling.current_label_model(spark, sf0001).stages[-1].getOrDefault("centres")

"""A small headed CSV log with edge cases, read with the declared schema, worked by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskforge.operators import features as feat
from riskforge.operators import profiling as prof
from riskforge.operators.transforms import MedianImputer
from riskforge.functions.timestamps import time_parts
from riskforge.sources.tables import read_transactions_csv, transactions_for_features, with_event_time

# Made-up transactions: negative totals, a total of exactly -1, an all-missing
# customer, a missing customer and channel, and a product tie.
LOG = """TransactionId,CustomerId,TransactionStartTime,Amount,Value,ProductCategory,ChannelId,FraudResult
T01,C1,2019-01-01 10:00:00,1000,1000,airtime,ChannelId_3,0
T02,C1,2019-01-05 23:00:00,-200,200,financial_services,ChannelId_2,0
T03,C1,2019-01-09 23:00:00,400,400,airtime,ChannelId_3,0
T04,C2,2019-01-10 01:00:00,5000,5000,utility_bill,ChannelId_3,1
T05,C3,2019-01-02 08:00:00,-50,50,financial_services,ChannelId_2,0
T06,C3,2019-01-03 08:00:00,-50,50,financial_services,ChannelId_2,0
T07,C4,2019-01-06 12:00:00,-1,1,tv,ChannelId_1,0
T08,C5,2019-01-07 00:00:00,,,data_bundles,ChannelId_5,
T09,C6,2019-01-04 01:00:00,300,300,ticket,ChannelId_3,0
T10,,2019-01-08 09:00:00,100,100,airtime,,0
"""

EXPECTED = {
    # customer: recency, frequency, monetary, avg, std, monetary_log, fraud_count, fraud_rate, total
    "C1": (0, 3, 1200.0, 400.0, 600.0, 7.090910, 0, 0.0, 3),
    "C2": (0, 1, 5000.0, 5000.0, 0.0, 8.517393, 1, 1.0, 1),
    "C3": (6, 2, -100.0, -50.0, 0.0, None, 0, 0.0, 2),
    "C4": (3, 1, -1.0, -1.0, 0.0, None, 0, 0.0, 1),
    "C5": (3, 1, 0.0, 0.0, 0.0, 0.0, 0, None, 0),
    "C6": (6, 1, 300.0, 300.0, 0.0, 5.707110, 0, 0.0, 1),
}


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("log") / "transactions.csv"
    path.write_text(LOG)
    return read_transactions_csv(spark, str(path))


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_customer_blocks(log):
    model = feat.CustomerFeatures().fit(log)
    assert model.getOrDefault("products") == ["airtime", "financial_services", "data_bundles", "ticket", "tv"]
    assert model.getOrDefault("channels") == ["ChannelId_1", "ChannelId_2", "ChannelId_3", "ChannelId_5"]
    rows = {r["CustomerId"]: r for r in model.transform(log).collect()}
    assert set(rows) == set(EXPECTED)
    names = ["recency", "frequency", "monetary", "avg_transaction", "std_transaction", "monetary_log",
             "fraud_count", "fraud_rate", "total_transactions"]
    for cid, want in EXPECTED.items():
        for name, value in zip(names, want):
            assert _close(rows[cid][name], value), (cid, name, rows[cid][name], value)
    assert rows["C2"]["product_airtime"] == 0 and rows["C2"]["product_tv"] == 0


def test_median_fill(log):
    table = feat.CustomerFeatures().fit(log).transform(log)
    fills = MedianImputer(excludeCols=["CustomerId"]).fit(table).fill_values()
    assert _close(fills["monetary_log"], 6.399010)
    assert fills["fraud_rate"] == 0.0


def test_weekday_and_snapshot(log):
    timed = with_event_time(log)
    parts = {r["TransactionId"]: r["dayofweek"] for r in timed.select("TransactionId", time_parts("event_time")["dayofweek"].alias("dayofweek")).collect()}
    assert parts["T01"] == 1 and parts["T07"] == 6
    snap = feat.snapshot_time(transactions_for_features(log)).first()
    assert snap["rows_with_time"] == 10


def test_describe_and_boxplot(log):
    d = prof.describe_numeric(log, ["Amount"]).first()
    assert d["count"] == 9 and _close(d["mean"], 722.111111) and _close(d["std"], 1643.624078)
    assert (d["min"], d["q25"], d["q50"], d["q75"], d["max"]) == (-200.0, -50.0, 100.0, 400.0, 5000.0)
    b = prof.boxplot_outliers(log, ["Amount"]).first()
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (-200.0, 1000.0, 1)


def test_histogram_widens_a_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,), (float("nan"),)], "Amount double")
    hist = prof.amount_histogram(df).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r["transactions"] for r in hist) == 2
    assert hist[0]["lower"] == 4.5 and _close(hist[-1]["upper"], 5.5)

"""Hourly counts: final once published, whatever the cuts and restarts of the stream."""

from __future__ import annotations

import datetime as dt

import pytest

from riskforge.plans.profiling_sql import HOURLY_FRAUDS_SQL
from riskforge.streaming import hourly
from riskforge.streaming.sources import LANDED_SCHEMA
from tests.conftest import assert_frames_match, duckdb_result, spark_pandas


def _row(name, event, landed, fraud=0, customer="C1"):
    at = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=landed)
    return (name, customer, event, 1.0, 1.0, "airtime", "ChannelId_1", fraud, int(landed), at)


# Made-up feed in landing order; the number is the hour after 1 March 00:00 at which a row lands.
FEED = [
    _row("T1", "2023-03-01T10:00:00Z", 10.5, 1),
    _row("T1", "2023-03-01T10:00:00Z", 10.5, 1),
    _row("T2", "2023-03-01T10:59:59Z", 11, None, None),
    _row("far", "2090-01-01T00:00:00Z", 12, 1),
    _row("T1", "2023-03-01T10:00:00Z", 30, 0),  # sent again with another flag
    _row("T3", "2023-03-01T10:30:00Z", 34.5, 1),  # exactly a day late
    _row("T4", "2023-03-01T10:30:00Z", 34.6, 1),
    _row("no time", "unknown", 34.7, 1),
    _row("T5", "2023-03-02T12:00:00+02:00", 35, 1),
    _row("T6", "2023-03-04T00:00:00Z", 72),
    _row("T7", "2023-03-04T01:00:00Z", 73, 1),
]
COUNTS = {"2023-03-01 10": (3, 2), "2023-03-02 10": (1, 1), "2023-03-04 00": (1, 0), "2023-03-04 01": (1, 1), "2090-01-01 00": (1, 1)}


def _hours(df):
    # spark_pandas collects session-local wall times, so the hour is taken from the epoch.
    rows = df.selectExpr("unix_seconds(hour) AS s", "transactions", "fraud_count").collect()
    got = {dt.datetime.fromtimestamp(r.s, dt.timezone.utc).strftime("%Y-%m-%d %H"): (r.transactions, r.fraud_count) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("cuts", [(), (6,), (1, 3, 4, 5, 8, 9, 10)])
def test_cuts_and_restarts_change_nothing(spark, tmp_path, cuts):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    published = {}
    for start, end in zip((0, *cuts), (*cuts, len(FEED))):
        spark.createDataFrame(FEED[start:end], LANDED_SCHEMA).write.mode("append").parquet(landing)
        hourly.run_hourly_stream(spark, landing, table, checkpoint)
        now = _hours(hourly.hourly_frauds(spark, table))
        assert published.items() <= now.items()
        published = now
    assert published == {hour: COUNTS[hour] for hour in ("2023-03-01 10", "2023-03-02 10")}
    assert _hours(hourly.hourly_frauds(spark, table, ended=True)) == COUNTS
    assert {r.TransactionId for r in hourly.rows_set_aside(spark, table).collect()} == {"T4", "no time"}


def test_replays_and_rows_out_of_order(spark, tmp_path):
    table = str(tmp_path)
    for epoch, rows in ((0, FEED[:6]), (0, FEED[:6]), (1, FEED[6:]), (1, FEED[6:]), (2, FEED[2:3])):
        hourly.count_batch(table, spark.createDataFrame(rows, LANDED_SCHEMA), epoch, "one")
    assert _hours(hourly.hourly_frauds(spark, table, ended=True)) == COUNTS
    assert {r.TransactionId for r in hourly.rows_set_aside(spark, table).collect()} == {"T2", "T4", "no time"}
    for epoch in (0, 3, 7):
        with pytest.raises(ValueError):
            hourly.count_batch(table, spark.createDataFrame(FEED, LANDED_SCHEMA), epoch, "another")


def test_whole_feed_equals_reference_sql(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{sf0001}/txn_log.parquet").write.parquet(landing)
    hourly.run_hourly_stream(spark, landing, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    got = spark_pandas(hourly.hourly_frauds(spark, str(tmp_path / "table"), ended=True).selectExpr("unix_seconds(hour) AS hour", "transactions", "fraud_count"))
    want = duckdb_result(sf0001, HOURLY_FRAUDS_SQL)
    want["hour"] = want["hour"].map(lambda t: int(t.timestamp()))
    assert_frames_match(got, want, ["hour"])

"""Streaming jobs: the final result equals the batch job, across a stop and restart, and replays change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskforge.operators.features import customer_aggregate, fit_snapshot_micros
from riskforge.operators import profiling as prof
from riskforge.plans.models import fit_and_save_bundle
from riskforge.sources.tables import transactions_for_features, with_event_time
from riskforge.streaming import aggregates, transactions
from riskforge.streaming.sources import LANDED_SCHEMA
from tests.conftest import assert_frames_match, spark_pandas


def _ts(day, hour=0, minute=0, micro=0):
    return dt.datetime(2023, 3, day, hour, minute, 0, micro)


def _landed_rows():
    # Made-up landed feed: a copy, a re-delivery, a correction, a late row, a NULL customer and junk times.
    return [
        # batch 1
        ("T1", "C1", "2023-03-01T10:00:00Z", 100.0, 100.0, "airtime", "ChannelId_1", 0, 1, _ts(1, 10, 1)),
        ("T1", "C1", "2023-03-01T10:00:00Z", 100.0, 100.0, "airtime", "ChannelId_1", 0, 1, _ts(1, 10, 1)),
        ("T2", "C2", "2023-03-01 11:00:00", -50.0, 50.0, "tv", "ChannelId_2", 0, 1, _ts(1, 11, 2)),
        ("T3", None, "2023-03-02T09:00:00+03:00", 10.0, 10.0, "airtime", None, None, 1, _ts(2, 6, 5)),
        # batch 2
        ("T2", "C2", "2023-03-01 11:00:00", -50.0, 50.0, "tv", "ChannelId_2", 0, 2, _ts(3, 1, 0)),
        ("T4", "C1", "unknown", float("nan"), float("nan"), "airtime", "ChannelId_1", 1, 2, _ts(3, 2, 0)),
        ("T5", "C3", "2023-02-20T08:00:00Z", 70.0, 70.0, None, "ChannelId_3", 0, 2, _ts(3, 3, 0)),
        # batch 3
        ("T1", "C1", "2023-03-01T10:00:00Z", 120.0, 120.0, "airtime", "ChannelId_1", 1, 3, _ts(5, 0, 0)),
        ("T6", "C3", "2023-03-04T23:59:59Z", None, 5.0, "data_bundles", "ChannelId_3", 0, 3, _ts(5, 1, 0)),
    ]


def _land(spark, rows, landing, schema):
    """Writes each group of rows as its own landing file."""
    for i, group in enumerate(rows):
        spark.createDataFrame(group, schema).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture()
def feed(spark, tmp_path):
    rows = _landed_rows()
    groups = [[r for r in rows if r[8] == b] for b in (1, 2, 3)]
    return spark.createDataFrame(rows, LANDED_SCHEMA), groups, tmp_path


def test_versions_are_stored_as_rows_and_not_in_growing_lists(spark, feed):
    all_rows, _, tmp = feed
    transactions.upsert_batch(str(tmp / "t"), all_rows, 0, "one")
    stored = spark.read.parquet(str(tmp / "t"))
    assert not [name for name, kind in stored.dtypes if kind.startswith("array")]
    assert stored.count() == all_rows.select("TransactionId", "ingest_ts").distinct().count()


def test_customer_stream_equals_batch(spark, feed):
    all_rows, groups, tmp = feed
    landing, table, ckpt = str(tmp / "landing"), str(tmp / "table"), str(tmp / "ckpt")
    _land(spark, groups[:1], landing, LANDED_SCHEMA)
    aggregates.run_customer_stream(spark, landing, table, ckpt, 1)
    _land(spark, groups[1:], landing, LANDED_SCHEMA)
    aggregates.run_customer_stream(spark, landing, table, ckpt, 1)
    got = spark_pandas(aggregates.customer_measures(spark, table))
    tx = transactions_for_features(all_rows)
    want = spark_pandas(customer_aggregate(tx, fit_snapshot_micros(tx), blocks=("rfm", "fraud")))
    assert_frames_match(got, want, ["CustomerId"])


def test_snapshot_of_a_stream_reads_event_times_alone(spark, feed, capsys):
    all_rows, groups, tmp = feed
    landing, table, ckpt = str(tmp / "landing"), str(tmp / "table"), str(tmp / "ckpt")
    _land(spark, groups, landing, LANDED_SCHEMA)
    aggregates.run_customer_stream(spark, landing, table, ckpt, 1)
    snapshot = aggregates.snapshot_of_stream(spark, table)
    assert snapshot.first()["snapshot"] == fit_snapshot_micros(transactions_for_features(all_rows))
    snapshot.explain("formatted")
    plan = capsys.readouterr().out
    assert "_last_time" in plan and "_monetary" not in plan


def test_daily_volume_stream_counts_late_rows(spark, feed):
    all_rows, groups, tmp = feed
    landing, table, ckpt = str(tmp / "landing"), str(tmp / "table"), str(tmp / "ckpt")
    _land(spark, groups, landing, LANDED_SCHEMA)
    aggregates.run_daily_volume_stream(spark, landing, table, ckpt, 1)
    got = spark_pandas(aggregates.daily_volume_table(spark, table))
    want = spark_pandas(prof.daily_volume(with_event_time(all_rows)))
    assert_frames_match(got, want, ["date"])


def test_new_checkpoint_on_an_old_table_loses_nothing(spark, feed):
    all_rows, groups, tmp = feed
    landing, table = str(tmp / "landing"), str(tmp / "table")
    _land(spark, groups[:1], landing, LANDED_SCHEMA)
    aggregates.run_daily_volume_stream(spark, landing, table, str(tmp / "first"), 1)
    _land(spark, groups[1:], landing, LANDED_SCHEMA)
    aggregates.run_daily_volume_stream(spark, landing, table, str(tmp / "second"))
    got = spark_pandas(aggregates.daily_volume_table(spark, table))
    assert_frames_match(got, spark_pandas(prof.daily_volume(with_event_time(all_rows))), ["date"])

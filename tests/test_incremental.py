"""Incremental refresh equals a full rebuild, resumes after the last committed batch, and replays nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskforge.operators.features import CustomerFeatures
from riskforge.operators.incremental import batch_state, merge_state
from riskforge.plans import incremental as jobs
from riskforge.plans import transactions
from riskforge.sources.batches import read_batches, write_batches
from tests.conftest import assert_frames_match, spark_pandas


def test_refresh_equals_full_rebuild(spark, odd_dir, tmp_path):
    got = spark_pandas(jobs.incremental_feature_refresh(spark, odd_dir, str(tmp_path)))
    want = spark_pandas(transactions.customer_features_unimputed(spark, odd_dir))
    assert_frames_match(got, want, ["CustomerId"], rel=1e-9, abs_=1e-6)


def test_restart_resumes_after_last_batch(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/txn_log.parquet")
    cut = log.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    assert jobs.run_refresh(spark, log.where(F.col("batch_id") <= cut), str(tmp_path)) == cut
    files = {r[0] for r in spark.read.parquet(str(tmp_path)).select(F.input_file_name()).distinct().collect()}
    last = jobs.run_refresh(spark, log, str(tmp_path))
    assert jobs.run_refresh(spark, log, str(tmp_path)) == last > cut
    assert files < {r[0] for r in spark.read.parquet(str(tmp_path)).select(F.input_file_name()).distinct().collect()}
    for upto in (cut, last):
        rows = log.where(F.col("batch_id") <= upto)
        got = spark_pandas(jobs.current_features(spark, str(tmp_path), upto))
        want = spark_pandas(CustomerFeatures().fit(rows).transform(rows))
        assert_frames_match(got, want, ["CustomerId"], rel=1e-9, abs_=1e-6)


def test_a_missing_batch_is_stored_and_later_ones_replaced(spark, sf0001, tmp_path):
    """A job that is stopped while it publishes its batches can leave a gap."""
    log = spark.read.parquet(f"{sf0001}/txn_log.parquet").where("batch_id between 1000 and 1400")
    missing = log.agg(F.percentile_approx("batch_id", 0.3)).first()[0]
    write_batches(batch_state(log.where(F.col("batch_id") != missing)), str(tmp_path), ["batch_id"])
    jobs.run_refresh(spark, log, str(tmp_path))
    got = spark_pandas(jobs.current_features(spark, str(tmp_path)))
    assert_frames_match(got, spark_pandas(CustomerFeatures().fit(log).transform(log)), ["CustomerId"], rel=1e-9, abs_=1e-6)
    with pytest.raises(FileNotFoundError):
        jobs.current_features(spark, str(tmp_path / "none"))


def test_many_distinct_values_stay_in_long_form(spark, tmp_path):
    # Made-up feed: one customer with many distinct junk categories.
    rows = [
        (f"T{i}", "C1", "2023-01-01T00:00:00Z", 1.0, 1.0, f"junk_{i}" if i % 2 else "airtime", "ChannelId_1", 0, i // 10, None)
        for i in range(60)
    ]
    schema = (
        "TransactionId string, CustomerId string, TransactionStartTime string, Amount double, Value double, "
        "ProductCategory string, ChannelId string, FraudResult int, batch_id bigint, ingest_ts timestamp"
    )
    log = spark.createDataFrame(rows, schema)
    jobs.run_refresh(spark, log, str(tmp_path))
    counts = merge_state(read_batches(spark, str(tmp_path)))
    assert counts.where("kind = 'product'").count() == 31 and counts.where("kind = 'channel'").count() == 1
    got = spark_pandas(jobs.current_features(spark, str(tmp_path)))
    want = spark_pandas(CustomerFeatures().fit(log).transform(log))
    assert_frames_match(got, want, ["CustomerId"], rel=1e-9, abs_=1e-6)

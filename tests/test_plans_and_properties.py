"""Plan shape (shuffles, pushdown, no Python UDFs) and properties that must not depend on layout."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskforge.operators import features as feat
from riskforge.operators import splits as sp
from riskforge.operators.incremental import batch_state, features_from_state
from riskforge.sources.tables import read_txn_log, transactions_for_features
from tests.conftest import assert_frames_match, spark_pandas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", _plan(df)))


def test_customer_aggregate_is_one_shuffle_with_pruned_scan(spark, sf0001):
    tx = transactions_for_features(read_txn_log(spark, sf0001))
    vocab = feat.fit_vocabulary(tx)
    agg = feat.customer_aggregate(tx, vocab.snapshot_micros, vocab.products, vocab.channels)
    plan = _plan(agg)
    assert _exchanges(agg) == 1, plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "batch_id" not in plan.split("ReadSchema:")[-1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(CustomerId)]" in plan


def test_refreshed_features_move_the_stored_state_once(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/txn_log.parquet")
    batch_state(log).write.parquet(f"{tmp_path}/state")
    assert _exchanges(features_from_state(spark.read.parquet(f"{tmp_path}/state"))) == 1


def _rows():
    # Made-up transactions for property tests.
    row = st.tuples(
        st.sampled_from(["C1", "C2", "C3", None]),
        st.sampled_from(["2023-01-01T00:00:00Z", "2023-01-03 12:30:00", "2023-02-28T23:59:59+03:00", "junk", None]),
        st.one_of(st.none(), st.integers(-500, 500).map(float)),
        st.sampled_from(["airtime", "tv", " airtime", None]),
        st.sampled_from(["ChannelId_1", "ChannelId_2", None]),
        st.sampled_from([0, 1, None]),
    )
    return st.lists(row, min_size=1, max_size=30)


SCHEMA = "CustomerId string, TransactionStartTime string, Amount double, ProductCategory string, ChannelId string, FraudResult int"


@settings(max_examples=15, deadline=None)
@given(rows=_rows(), parts=st.integers(1, 5), seed=st.integers(0, 1000))
def test_features_ignore_row_order_and_partitioning(spark, rows, parts, seed):
    base = spark.createDataFrame(rows, SCHEMA)
    shuffled = base.orderBy(F.rand(seed)).repartition(parts)
    a = feat.CustomerFeatures().fit(base).transform(base)
    b = feat.CustomerFeatures().fit(shuffled).transform(shuffled)
    assert_frames_match(spark_pandas(b), spark_pandas(a), ["CustomerId"])


def test_case_only_differences_need_a_case_sensitive_session(spark):
    import pytest

    rows = [("C1", "2023-01-01T00:00:00Z", 1.0, "airtime", "ChannelId_1", 0), ("C1", None, 2.0, "Airtime", None, 0)]
    tx = transactions_for_features(spark.createDataFrame(rows, SCHEMA))
    with pytest.raises(ValueError, match="differ only in case"):
        feat.fit_vocabulary(tx)


@settings(max_examples=10, deadline=None)
@given(rows=_rows())
def test_fused_features_equal_joined_blocks(spark, rows):
    tx = transactions_for_features(spark.createDataFrame(rows, SCHEMA))
    vocab = feat.fit_vocabulary(tx)
    fused = feat.customer_aggregate(tx, vocab.snapshot_micros, vocab.products, vocab.channels)
    blocks = [
        feat.customer_aggregate(tx, vocab.snapshot_micros, vocab.products, vocab.channels, blocks=(b,))
        for b in feat.ALL_BLOCKS
    ]
    joined = blocks[0]
    for other in blocks[1:]:
        joined = joined.join(other, "CustomerId", "left")
    assert_frames_match(spark_pandas(joined), spark_pandas(fused), ["CustomerId"])


@settings(max_examples=10, deadline=None)
@given(labels=st.lists(st.sampled_from([0, 1]), min_size=1, max_size=60))
def test_split_is_disjoint_complete_and_stratified(spark, labels):
    df = spark.createDataFrame([(f"c{i}", y) for i, y in enumerate(labels)], "CustomerId string, is_high_risk int")
    split = {r["CustomerId"]: (r["is_high_risk"], r["split"]) for r in sp.stratified_split(df).collect()}
    assert len(split) == len(labels)
    for c in (0, 1):
        n_c = labels.count(c)
        test = sum(1 for y, s in split.values() if y == c and s == "test")
        assert abs(test - 0.2 * n_c) < 1
    folds = sp.stratified_folds(sp.stratified_split(df)).collect()
    assert {r["CustomerId"] for r in folds} == {k for k, (_, s) in split.items() if s == "train"}
    for c in (0, 1):
        sizes = [sum(1 for r in folds if r["is_high_risk"] == c and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1

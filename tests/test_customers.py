"""Labelled-customer and prediction jobs against reference SQL, plus model invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskforge.operators import evaluation as ev
from riskforge.operators import labels as lab
from riskforge.operators import splits as sp
from riskforge.plans import customers as jobs
from riskforge.plans import customers_sql as ref
from tests.conftest import assert_frames_match, duckdb_result, spark_pandas

CASES = [
    ("median_impute", ref.MEDIAN_IMPUTE_SQL, ["CustomerId"]),
    ("training_frame", ref.TRAINING_FRAME_SQL, ["CustomerId"]),
    ("standardize", ref.STANDARDIZE_SQL, ["CustomerId"]),
    ("balanced_weights", ref.BALANCED_WEIGHTS_SQL, ["CustomerId"]),
    ("label_distribution", ref.LABEL_DISTRIBUTION_SQL, ["is_high_risk"]),
    ("label_share_by_split", ref.LABEL_SHARE_BY_SPLIT_SQL, ["split", "is_high_risk"]),
    ("cluster_profile", ref.CLUSTER_PROFILE_SQL, ["cluster"]),
    ("riskiest_cluster", ref.RISKIEST_CLUSTER_SQL, None),
    ("high_risk_flag", ref.HIGH_RISK_FLAG_SQL, ["CustomerId"]),
    ("stratified_split", ref.STRATIFIED_SPLIT_SQL, ["CustomerId"]),
    ("stratified_folds", ref.STRATIFIED_FOLDS_SQL, ["CustomerId"]),
    ("classification_metrics", ref.CLASSIFICATION_METRICS_SQL, ["model"]),
    ("confusion_matrix", ref.CONFUSION_MATRIX_SQL, ["model"]),
    ("roc_auc", ref.ROC_AUC_SQL, ["model"]),
    ("compare_models", ref.COMPARE_MODELS_SQL, ["model"]),
    ("best_model", ref.BEST_MODEL_SQL, None),
    ("risk_decision", ref.RISK_DECISION_SQL, ["model", "CustomerId"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, keys):
    data_dir = f"{data_root}/{folder}"
    actual = spark_pandas(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(actual, expected, keys)


def _predictions(spark):
    # Made-up hold-out predictions of one model, worked by hand.
    probs = [0.9, 0.8, 0.5, 0.5, 0.3, 0.1, 0.1, 0.05]
    labels = [1, 0, 1, 0, 1, 0, 0, 0]
    rows = [("m", f"c{i}", y, p) for i, (p, y) in enumerate(zip(probs, labels))]
    return spark.createDataFrame(rows, "model string, CustomerId string, is_high_risk int, probability double")


def test_worked_metrics_example(spark):
    preds = _predictions(spark)
    m = ev.classification_metrics(preds).first()
    assert (m["accuracy"], m["precision"]) == (0.625, 0.5)
    assert math.isclose(m["recall"], 1 / 3) and math.isclose(m["f1"], 0.4)
    c = ev.confusion_counts(preds).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (4, 1, 2, 1)
    assert math.isclose(ev.roc_auc(preds).first()["roc_auc"], 11.5 / 15)


def test_roc_auc_is_null_for_one_class(spark):
    preds = spark.createDataFrame([("m", "a", 1, 0.3), ("m", "b", 1, 0.6)], "model string, CustomerId string, is_high_risk int, probability double")
    assert ev.roc_auc(preds).first()["roc_auc"] is None


def test_risk_decision_examples(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (0.9,), (None,), (float("nan"),)], "p double")
    d = ev.risk_decision(F.col("p"))
    rows = df.select(d["risk_label"], d["confidence"]).collect()
    assert rows[0]["risk_label"] == "Low Risk" and math.isclose(rows[0]["confidence"], 0.8)
    assert (rows[1]["risk_label"], rows[1]["confidence"]) == ("High Risk", 0.5)
    assert (rows[2]["risk_label"], rows[2]["confidence"]) == ("High Risk", 0.9)
    assert rows[3]["risk_label"] is None and rows[4]["risk_label"] is None


def test_weights_and_split_examples(spark):
    df = spark.createDataFrame([(f"c{i}", 1 if i < 3 else 0) for i in range(8)], "CustomerId string, is_high_risk int")
    w = {r["is_high_risk"]: r["weight"] for r in sp.balanced_weights(df).collect()}
    assert math.isclose(w[1], 4 / 3) and math.isclose(w[0], 0.8)
    assert sp.holdout_quotas({0: 85, 1: 15}) == {0: 17, 1: 3}


def test_scores_handle_the_pole(spark):
    # Made-up cluster means around the F = -1 pole of the disengagement score.
    base = [(1, -0.16, -0.40, -0.42), (2, -0.43, 1.03, 0.94)]
    for m, expect in [(-0.96, 0), (-1.00, 0), (-1.04, 1)]:
        rows = [(0, 2.56, -1.45, m)] + base
        prof = spark.createDataFrame(rows, "cluster int, recency double, frequency double, monetary double")
        assert lab.riskiest_cluster(prof).first()["cluster"] == expect


def test_kmeans_recovers_planted_groups(spark):
    import random

    # Made-up customers planted in three well-separated groups.
    rnd = random.Random(7)
    rows = []
    for g, (r, f, m) in enumerate([(5, 40, 20000), (30, 10, 3000), (200, 1, 50)]):
        for i in range(50):
            jit = lambda v: v * (1 + rnd.uniform(-0.05, 0.05))
            rows.append((f"g{g}_{i}", jit(r), jit(f), jit(m)))
    df = spark.createDataFrame(rows, "CustomerId string, recency double, frequency double, monetary double")
    labelled, summary = lab.high_risk_label(df)
    out = {r["CustomerId"]: r for r in labelled.collect()}
    for cid, r in out.items():
        assert r["is_high_risk"] == (1 if cid.startswith("g2_") else 0)
    assert summary.count() == 3


def test_rfm_clusters_form_a_fixed_point(spark, sf001):
    df = jobs.rfm_clusters(spark, sf001)
    rows = df.collect()
    assert {r["cluster"] for r in rows} == {0, 1, 2}
    points, zcols = lab.with_standardized_rfm(jobs.read_labeled(spark, sf001).select("CustomerId", *lab.RFM))
    z = {r["CustomerId"]: [r[c] for c in zcols] for r in points.collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], []).append(z[r["CustomerId"]])
    means = {c: [sum(v[j] for v in pts) / len(pts) for j in range(3)] for c, pts in groups.items()}
    assert means[0][0] <= means[1][0] <= means[2][0]
    for r in rows:
        d = {c: sum((a - b) ** 2 for a, b in zip(z[r["CustomerId"]], m)) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
        assert math.isclose(r["distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)


def test_approx_median_fill_is_a_near_middle_value(spark, sf001):
    exact = {r["CustomerId"]: r for r in jobs.read_labeled(spark, sf001).collect()}
    approx = jobs.approx_median_impute(spark, sf001).collect()
    col = "monetary_log"
    values = sorted(r[col] for r in exact.values() if r[col] is not None)
    n = len(values)
    fills = {r[col] for r in approx if exact[r["CustomerId"]][col] is None}
    assert len(fills) == 1
    fill = fills.pop()
    ranks = [i for i, v in enumerate(values) if v == fill]
    assert ranks and min(abs(i - (n - 1) / 2) for i in ranks) <= 0.001 * n + 1

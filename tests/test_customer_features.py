"""Customer feature tables: reference SQL, laws, and the saved pipeline's reuse."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel

from riskforge.plans import customer_features as jobs
from riskforge.plans import customer_features_sql as ref
from tests.conftest import assert_frames_match, duckdb_result, spark_pandas

CASES = [
    ("build_customer_features", ref.BUILD_CUSTOMER_FEATURES_SQL),
    ("build_scaled_features", ref.BUILD_SCALED_FEATURES_SQL),
    ("apply_fitted_features", ref.APPLY_FITTED_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, tmp_path):
    data_dir = f"{data_root}/{folder}"
    actual = spark_pandas(getattr(jobs, name)(spark, data_dir, str(tmp_path)))
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(actual, expected, ["CustomerId"], rel=1e-8, abs_=1e-8)


def test_scaled_columns_have_unit_population_deviation(spark, sf001, tmp_path):
    df = spark_pandas(jobs.build_scaled_features(spark, sf001, str(tmp_path)))
    for c in ["recency", "frequency", "monetary", "fraud_rate"]:
        assert abs(df[c].mean()) < 1e-9
        assert math.isclose(df[c].std(ddof=0), 1.0, rel_tol=1e-9)


def test_saved_pipeline_reproduces_the_table(spark, sf0001, tmp_path):
    table = jobs.build_customer_features(spark, sf0001, str(tmp_path))
    runs = list((tmp_path / "customer_features").iterdir())
    reloaded = PipelineModel.load(str(runs[0] / "pipeline"))
    again = reloaded.transform(spark.read.parquet(f"{sf0001}/txn_log.parquet"))
    assert_frames_match(spark_pandas(again), spark_pandas(table), ["CustomerId"])


def test_label_customers_flags_one_whole_cluster(spark, sf001, tmp_path):
    rows = jobs.label_customers(spark, sf001, str(tmp_path)).collect()
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], set()).add(r["is_high_risk"])
    assert set(clusters) == {0, 1, 2}
    assert all(len(v) == 1 for v in clusters.values())
    assert sum(1 for v in clusters.values() if v == {1}) == 1


def test_feature_csv_round_trip(spark, sf0001, tmp_path):
    from riskforge.sources.tables import read_feature_csv

    table = spark_pandas(jobs.build_customer_features(spark, sf0001, str(tmp_path)))
    run = next((tmp_path / "customer_features").iterdir())
    back = read_feature_csv(spark, str(run / "features_csv"))
    assert back.columns == list(table.columns)
    assert_frames_match(spark_pandas(back.select(*[back[c].cast("double") if c != "CustomerId" else back[c] for c in back.columns])), table, ["CustomerId"], rel=1e-12, abs_=1e-12)

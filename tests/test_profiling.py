"""Profiling jobs against reference SQL, plus the laws of the approximate variants."""

from __future__ import annotations

import duckdb
import pytest

from riskforge.plans import profiling as jobs
from riskforge.plans import profiling_sql as ref
from tests.conftest import assert_frames_match, duckdb_result, spark_pandas

CASES = [
    ("table_overview", ref.TABLE_OVERVIEW_SQL, ["column_name"]),
    ("missing_report", ref.MISSING_REPORT_SQL, ["column_name"]),
    ("describe_numeric", ref.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    ("amount_histogram", ref.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("fraud_balance", ref.FRAUD_BALANCE_SQL, ["FraudResult"]),
    ("amount_by_fraud", ref.AMOUNT_BY_FRAUD_SQL, ["FraudResult"]),
    ("daily_volume", ref.DAILY_VOLUME_SQL, ["date"]),
    ("correlation_matrix", ref.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    ("boxplot_outliers", ref.BOXPLOT_OUTLIERS_SQL, ["column_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, keys):
    data_dir = f"{data_root}/{folder}"
    actual = spark_pandas(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(actual, expected, keys)


def _rank_bounds(data_dir, column, value):
    con = duckdb.connect()
    v = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    path = f"{data_dir}/txn_log.parquet"
    below, at, n = con.execute(
        f"SELECT count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x = ?), count(x) FROM (SELECT {v} AS x FROM '{path}')",
        [value, value],
    ).fetchone()
    return below, below + at - 1, n


@pytest.mark.parametrize("name", ["approx_describe", "approx_boxplot"])
def test_approximate_quartiles_are_data_values_within_rank_error(spark, sf001, name):
    df = spark_pandas(getattr(jobs, name)(spark, sf001))
    quartile_cols = ["q25", "q50", "q75"] if name == "approx_describe" else ["q1", "median", "q3"]
    for _, row in df.iterrows():
        for p, qc in zip([0.25, 0.5, 0.75], quartile_cols):
            lo, hi, n = _rank_bounds(sf001, row["column_name"], row[qc])
            assert hi >= lo, (row["column_name"], qc, "not a data value")
            target = p * (n - 1)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_histogram_counts_sum_to_present_amounts(spark, odd_dir):
    hist = spark_pandas(jobs.amount_histogram(spark, odd_dir))
    assert len(hist) == 50
    n = duckdb.connect().execute(
        f"SELECT count(*) FROM '{odd_dir}/txn_log.parquet' WHERE Amount IS NOT NULL AND NOT isnan(Amount)"
    ).fetchone()[0]
    assert hist["transactions"].sum() == n


def test_eda_report_has_every_section(spark, sf0001):
    report = jobs.eda_report(spark, sf0001)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {
        "overview", "missing", "describe", "histogram", "fraud_balance", "amount_by_fraud",
        "top_categories", "daily_volume", "correlation", "boxplot",
    }


def test_shared_pass_equals_the_separate_profiles(spark, odd_dir):
    from riskforge.operators import profiling as prof

    log = spark.read.parquet(f"{odd_dir}/txn_log.parquet")
    shared = prof.global_profiles(log)
    pairs = [
        ("overview", prof.table_overview(log), ["column_name"]),
        ("missing", prof.missing_report(log), ["column_name"]),
        ("describe", prof.describe_numeric(log), ["column_name"]),
        ("correlation", prof.correlation_matrix(log), ["col_a", "col_b"]),
        ("boxplot", prof.boxplot_outliers(log), ["column_name"]),
    ]
    for name, separate, keys in pairs:
        assert_frames_match(spark_pandas(shared[name]), spark_pandas(separate), keys)

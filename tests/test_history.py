"""Monthly history: each month equals the features of the log cut off at that month's end."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskforge.plans import transactions
from riskforge.sources.tables import with_event_time
from tests.conftest import assert_frames_match, spark_pandas


def test_each_month_equals_a_log_that_ends_there(spark, odd_dir, tmp_path):
    history = transactions.monthly_feature_history(spark, odd_dir).toPandas()
    months = sorted(history.month.unique())
    log = with_event_time(spark.read.parquet(f"{odd_dir}/txn_log.parquet"))
    for month in (months[0], months[len(months) // 2], months[-1]):
        end = F.add_months(F.lit(month), 1).cast("string")
        early = log.where(F.col("event_time") < F.concat(end, F.lit("T00:00:00Z")).cast("timestamp"))
        early.drop("event_time").write.parquet(f"{tmp_path}/{month}/txn_log.parquet")
        want = spark_pandas(transactions.customer_features_unimputed(spark, f"{tmp_path}/{month}"))
        got = history[history.month == month].drop(columns="month")
        assert_frames_match(got, want[list(got.columns)], ["CustomerId"], rel=1e-8, abs_=1e-6)

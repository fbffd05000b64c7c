"""Log-level jobs against their reference SQL, on the scaled tables and on the odd rows."""

from __future__ import annotations

import pytest

from riskforge.plans import transactions as jobs
from riskforge.plans import transactions_sql as ref
from tests.conftest import assert_frames_match, duckdb_result, spark_pandas

CASES = [
    ("parse_timestamps", ref.PARSE_TIMESTAMPS_SQL, ["TransactionId", "ingest_ts"]),
    ("time_features", ref.TIME_FEATURES_SQL, ["TransactionId", "ingest_ts"]),
    ("snapshot_time", ref.SNAPSHOT_TIME_SQL, None),
    ("rfm_features", ref.RFM_FEATURES_SQL, ["CustomerId"]),
    ("fraud_features", ref.FRAUD_FEATURES_SQL, ["CustomerId"]),
    ("product_features", ref.PRODUCT_FEATURES_SQL, ["CustomerId"]),
    ("channel_features", ref.CHANNEL_FEATURES_SQL, ["CustomerId"]),
    ("distinct_channels", ref.DISTINCT_CHANNELS_SQL, ["ChannelId"]),
    ("customer_features_unimputed", ref.CUSTOMER_FEATURES_UNIMPUTED_SQL, ["CustomerId"]),
    ("top_categories", ref.TOP_CATEGORIES_SQL, ["rank"]),
    ("preview_rows", ref.PREVIEW_ROWS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, keys):
    data_dir = f"{data_root}/{folder}"
    actual = spark_pandas(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(actual, expected, keys)


def test_every_channel_gets_a_column(spark):
    """A made-up log with more than a thousand channels."""
    from riskforge.operators.features import fit_vocabulary

    log = spark.range(1001).selectExpr("'tv' AS ProductCategory", "concat('c', id) AS ChannelId", "timestamp'2023-01-01' AS event_time")
    assert len(fit_vocabulary(log).channels) == 1001

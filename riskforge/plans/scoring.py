"""Batch scoring jobs with the saved bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import requests as rq
from riskforge.operators.scoring import load_bundle, score
from riskforge.plans.customer_features import fit_feature_pipeline
from riskforge.plans.models import current_bundle
from riskforge.sources.tables import KEY, read_table, read_txn_log
from riskforge.sources.workspace import new_output_dir


def score_customers(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Builds every customer's features from the log and scores them with the bundle.

    Without a bundle path, the current bundle is used; either way it is
    loaded from storage, failing if absent.
    """
    bundle = load_bundle(bundle_path or current_bundle(spark, data_dir))
    _, features = fit_feature_pipeline(read_txn_log(spark, data_dir), new_output_dir(spark, "customer_scores"))
    return score(bundle, features, keep=[KEY])


def score_requests_batch(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Validates scoring requests and scores the valid ones; rejects are kept with their errors.

    The requests are parsed and checked once, into a staging table; the
    rejects and the scores are both taken from it.
    """
    bundle = load_bundle(bundle_path or current_bundle(spark, data_dir))
    requests = read_table(spark, data_dir, "score_requests")
    base = new_output_dir(spark, "request_scores")
    rq.checked_once(requests).write.parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    checked.where(F.size("errors") > 0).select("request_id", "errors").write.parquet(f"{base}/rejects")
    valid = checked.where(F.size("errors") == 0).select("request_id", *rq.REQUEST_FIELDS)
    score(bundle, valid, keep=["request_id"]).write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")

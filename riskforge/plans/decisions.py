"""What stands behind the risk decisions: their main reasons, and how they change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.features import CHANNEL_PREFIX, PRODUCT_PREFIX
from riskforge.operators.history import as_known_then, monthly_features, monthly_top_products, moves
from riskforge.operators.scoring import align_columns, bundle_features, load_bundle, main_reasons, score
from riskforge.plans.customer_features import fit_feature_pipeline
from riskforge.plans.models import current_bundle
from riskforge.sources.tables import KEY, read_txn_log
from riskforge.sources.workspace import new_output_dir


def risk_reasons(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """The three main reasons for each High Risk decision, to tell a declined customer why."""
    bundle = load_bundle(bundle_path or current_bundle(spark, data_dir))
    base = new_output_dir(spark, "risk_reasons")
    _, features = fit_feature_pipeline(read_txn_log(spark, data_dir), base)
    names = bundle_features(bundle)
    rows = align_columns(features, names, keep=[KEY]).withColumn("own", F.array(*names))
    declined = score(bundle, rows, keep=[KEY, "own"]).where(F.col("risk_label") == "High Risk")
    declined.write.parquet(f"{base}/declined")
    return main_reasons(bundle, spark.read.parquet(f"{base}/declined"), KEY)


def risk_migration(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Customers who moved between Low Risk and High Risk or stayed, per month, scored as they stood at each month's end."""
    bundle = load_bundle(bundle_path or current_bundle(spark, data_dir))
    products, channels = (
        [n.removeprefix(prefix) for n in bundle_features(bundle) if n.startswith(prefix)] for prefix in (PRODUCT_PREFIX, CHANNEL_PREFIX)
    )
    log, path = read_txn_log(spark, data_dir), new_output_dir(spark, "risk_migration")
    monthly_features(log, products, channels).write.parquet(path)
    history = as_known_then(spark.read.parquet(path), monthly_top_products(log))
    return moves(score(bundle, history, keep=["month", KEY]), "risk_label")

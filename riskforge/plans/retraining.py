"""From the raw transaction log to a fitted risk model in one job, by the proxy label or by what customers did next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.evaluation import roc_auc
from riskforge.operators.features import MEASURE_COLUMNS
from riskforge.operators.labels import high_risk_label
from riskforge.operators.scoring import load_bundle, save_bundle, score
from riskforge.operators.splits import stratified_split
from riskforge.operators.training import class_one_probability
from riskforge.operators.transforms import PopulationScaler
from riskforge.plans.customer_features import backtest_customers, fit_feature_pipeline
from riskforge.plans.models import fit_bundle
from riskforge.sources.tables import KEY, LABEL, feature_columns, read_txn_log
from riskforge.sources.workspace import new_output_dir, publish

OUTCOME_MODEL = "outcome_model"


def retrain_from_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds features, derives the proxy label, fits the deployable forest on it and scores every customer.

    Each stage reads what the one before wrote: the features, the same with measures scaled, the labelled table, and the
    model bundle, which takes unscaled features. The bundle stays with this run; the one that scoring jobs use is another.
    """
    base = new_output_dir(spark, "retraining", out_dir)
    _, built = fit_feature_pipeline(read_txn_log(spark, data_dir), f"{base}/staging")
    built.write.parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    PopulationScaler(inputCols=MEASURE_COLUMNS).fit(features).transform(features).write.parquet(f"{base}/scaled_features")
    labels, _ = high_risk_label(spark.read.parquet(f"{base}/scaled_features"))
    features.join(labels.select(KEY, LABEL), KEY).write.parquet(f"{base}/labelled")
    labelled = spark.read.parquet(f"{base}/labelled")
    save_bundle(fit_bundle(labelled), f"{base}/model")
    score(load_bundle(f"{base}/model"), labelled, keep=[KEY, LABEL]).write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def train_on_outcome(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compares a model of who goes quiet with one of the proxy label, both judged by who did go quiet.

    Features and label come from the transactions before the cut-off. A customer without a later one went quiet. The
    outcome model is saved and published under its own name; scoring jobs go on using the bundle they have.
    """
    base = new_output_dir(spark, "outcome_training", out_dir)
    features, customers = backtest_customers(read_txn_log(spark, data_dir), base)
    outcome = (F.col("later_transactions") == 0).cast("int")
    targets = customers.select(KEY, F.col(LABEL).alias("proxy"), outcome.alias("outcome"))
    stratified_split(features.join(targets, KEY), label="outcome").write.parquet(f"{base}/prepared")
    prepared = spark.read.parquet(f"{base}/prepared")

    def side(split: str, target: str) -> DataFrame:
        return prepared.where(F.col("split") == split).select(*features.columns, F.col(target).alias(LABEL))

    scored = []
    for target in ("outcome", "proxy"):
        save_bundle(fit_bundle(side("train", target)), f"{base}/{target}_model")
        scored.append(class_one_probability(load_bundle(f"{base}/{target}_model"), side("test", "outcome"), target))
    rows = {r["split"]: r["count"] for r in prepared.groupBy("split").count().collect()}
    publish(spark, data_dir, {OUTCOME_MODEL: (f"{base}/outcome_model", rows.get("train", 0), len(feature_columns(features)))})
    sizes = [F.lit(rows.get(split, 0)).cast("long").alias(f"{split}_rows") for split in ("train", "test")]
    return roc_auc(scored[0].unionByName(scored[1])).select(F.col("model").alias("trained_on"), *sizes, "roc_auc")

"""The customer feature table and the proxy label, built from the transaction log.

The fitted steps - snapshot and vocabularies, medians, and (for the scaled
table) means and deviations - are assembled into one ``PipelineModel`` and
saved next to the table, so new transactions can be turned into the same
columns later. The per-customer aggregate is written once and read back;
every later statistic is computed over that customer table, never over the
log again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import labels as lab
from riskforge.operators.features import MEASURE_COLUMNS, CustomerFeatures
from riskforge.operators.transforms import MedianImputer, PopulationScaler
from riskforge.sources.tables import EVENT_TIME, KEY, LABEL, read_txn_log, with_event_time, write_headed_csv
from riskforge.sources.workspace import new_output_dir, publish

# Fit and apply rows for fitted-feature reuse are separated at this UTC instant.
FIT_BEFORE = "2023-05-01 00:00:00"

# Published names of the scaled feature table and of the same table with its label.
FEATURES, LABELLED = "customer_features", "customer_features_with_target"


def _cut_off() -> Column:
    return F.to_timestamp(F.lit(FIT_BEFORE + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def _about(table: DataFrame, location: str) -> tuple[str, int, int]:
    return location, table.count(), len(table.columns)


def fit_feature_pipeline(log: DataFrame, staging_dir: str, scale: bool = False) -> tuple[PipelineModel, DataFrame]:
    """Fits the feature steps on ``log``; returns the fitted pipeline and its output on ``log``.

    The unimputed customer aggregate is staged as Parquet under
    ``staging_dir``, so the log is scanned twice (vocabulary fit and
    aggregate), whatever number of statistics follow.
    """
    spark = log.sparkSession
    features = CustomerFeatures().fit(log)
    features.transform(log).write.parquet(f"{staging_dir}/unimputed")
    unimputed = spark.read.parquet(f"{staging_dir}/unimputed")
    imputer = MedianImputer(excludeCols=[KEY]).fit(unimputed)
    out = imputer.transform(unimputed)
    stages = [features, imputer]
    if scale:
        scaler = PopulationScaler(inputCols=MEASURE_COLUMNS).fit(out)
        out = scaler.transform(out)
        stages.append(scaler)
    return PipelineModel(stages=stages), out


def write_features(model: PipelineModel, table: DataFrame, out_dir: str) -> None:
    """Saves the fitted pipeline and writes the table as headed CSV and as Parquet."""
    model.write().save(f"{out_dir}/pipeline")
    write_headed_csv(table, f"{out_dir}/features_csv")
    table.write.parquet(f"{out_dir}/features")


def build_customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One imputed, unscaled feature row per customer, written with its fitted pipeline."""
    base = new_output_dir(spark, "customer_features", out_dir)
    model, table = fit_feature_pipeline(read_txn_log(spark, data_dir), f"{base}/staging")
    write_features(model, table, base)
    features = spark.read.parquet(f"{base}/features")
    publish(spark, data_dir, {"unscaled_customer_features": _about(features, f"{base}/features")})
    return features


def build_scaled_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same features with the ten measures z-scored (population deviation), counts raw."""
    base = new_output_dir(spark, "scaled_customer_features", out_dir)
    model, table = fit_feature_pipeline(read_txn_log(spark, data_dir), f"{base}/staging", scale=True)
    write_features(model, table, base)
    features = spark.read.parquet(f"{base}/features")
    publish(spark, data_dir, {FEATURES: _about(features, f"{base}/features")})
    return features


def apply_fitted_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits on transactions before the cut-off and applies the saved, reloaded fit to the later ones.

    Rows without a valid event time belong to neither side. The reloaded
    pipeline keeps the fitted snapshot, categories, channels and medians,
    so later runs give the same columns.
    """
    base = new_output_dir(spark, "fitted_features", out_dir)
    log = with_event_time(read_txn_log(spark, data_dir))
    fit_rows = log.where(F.col(EVENT_TIME) < _cut_off())
    apply_rows = log.where(F.col(EVENT_TIME) >= _cut_off())
    model, _ = fit_feature_pipeline(fit_rows, f"{base}/staging")
    model.write().save(f"{base}/pipeline")
    reloaded = PipelineModel.load(f"{base}/pipeline")
    reloaded.transform(apply_rows).write.parquet(f"{base}/applied")
    return spark.read.parquet(f"{base}/applied")


def label_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions to labelled customers: scaled features, three RFM clusters, and the proxy label.

    Writes the scaled feature table, the labelled table (features plus
    is_high_risk) and the cluster summary; returns key, cluster and label.
    """
    base = new_output_dir(spark, "labelled_customers", out_dir)
    model, scaled = fit_feature_pipeline(read_txn_log(spark, data_dir), f"{base}/staging", scale=True)
    write_features(model, scaled, f"{base}/scaled")
    features = spark.read.parquet(f"{base}/scaled/features")
    labelled, summary = lab.high_risk_label(features)
    labelled.write.parquet(f"{base}/clustered")
    clustered = spark.read.parquet(f"{base}/clustered")
    target = clustered.select(*features.columns, LABEL)
    target.write.parquet(f"{base}/labelled")
    write_headed_csv(target, f"{base}/labelled_csv")
    summary.write.parquet(f"{base}/cluster_summary")
    outputs = {FEATURES: _about(features, f"{base}/scaled/features"), LABELLED: _about(target, f"{base}/labelled")}
    publish(spark, data_dir, outputs)
    return clustered.select(KEY, "cluster", LABEL)


def backtest_customers(log: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """(unscaled features of the transactions before the cut-off, the same customers' label and later transactions)."""
    spark, log = log.sparkSession, with_event_time(log)
    _, built = fit_feature_pipeline(log.where(F.col(EVENT_TIME) < _cut_off()), f"{base}/staging")
    built.write.parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    scaled = PopulationScaler(inputCols=MEASURE_COLUMNS).fit(features).transform(features)
    labelled, _ = lab.high_risk_label(scaled)
    later = log.where(F.col(EVENT_TIME) >= _cut_off()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_later"))
    counted = labelled.select(KEY, LABEL).join(later, KEY, "left")
    counted.select(KEY, LABEL, F.coalesce("_later", F.lit(0)).alias("later_transactions")).write.parquet(f"{base}/customers")
    return features, spark.read.parquet(f"{base}/customers")


def label_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels customers on the transactions before the cut-off and counts their later ones.

    A useful label marks customers who come back less often. The share of
    customers with later transactions, per label value, is written with the run.
    """
    base = new_output_dir(spark, "label_backtest", out_dir)
    _, customers = backtest_customers(read_txn_log(spark, data_dir), base)
    returned = F.avg((F.col("later_transactions") > 0).cast("double"))
    customers.groupBy(LABEL).agg(returned.alias("share_with_later")).write.parquet(f"{base}/share_by_label")
    return customers

"""Jobs over the transaction log: parsing, customer feature blocks, vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.timestamps import time_parts
from riskforge.operators import features as feat
from riskforge.operators.history import monthly_features
from riskforge.sources.tables import EVENT_TIME, read_txn_log, transactions_for_features, with_event_time


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with its text event time parsed to a UTC instant (NULL when invalid)."""
    log = with_event_time(read_txn_log(spark, data_dir))
    return log.select("TransactionId", "ingest_ts", "TransactionStartTime", EVENT_TIME)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month, year and weekday (Monday = 0) of each row's event time, in UTC."""
    log = with_event_time(read_txn_log(spark, data_dir))
    parts = time_parts(EVENT_TIME)
    return log.select("TransactionId", "ingest_ts", EVENT_TIME, *[c.alias(n) for n, c in parts.items()])


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference time for recency: the latest parsed event time over all rows."""
    return feat.snapshot_time(with_event_time(read_txn_log(spark, data_dir)).select(EVENT_TIME))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary measures per customer."""
    tx = transactions_for_features(read_txn_log(spark, data_dir))
    return feat.customer_aggregate(tx, feat.fit_snapshot_micros(tx), blocks=("rfm",))


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, fraud rate and number of known flags per customer."""
    tx = transactions_for_features(read_txn_log(spark, data_dir))
    return feat.customer_aggregate(tx, None, blocks=("fraud",))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, transaction counts in the five most frequent product categories."""
    tx = transactions_for_features(read_txn_log(spark, data_dir))
    products = [r["ProductCategory"] for r in feat.top_values(tx, "ProductCategory", 5).collect()]
    return feat.customer_aggregate(tx, None, products=products, blocks=("product",))


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, transaction counts through every channel seen in the log."""
    tx = transactions_for_features(read_txn_log(spark, data_dir))
    vocab = feat.fit_vocabulary(tx)
    return feat.customer_aggregate(tx, None, channels=vocab.channels, blocks=("channel",))


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel vocabulary, with each channel's first landing time and row count."""
    return feat.first_appearance(read_txn_log(spark, data_dir), "ChannelId").select("ChannelId", "first_seen", "rows")


def customer_features_unimputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four feature blocks in one wide row per customer, before imputation."""
    log = read_txn_log(spark, data_dir)
    return feat.CustomerFeatures().fit(log).transform(log)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent product categories with their transaction counts."""
    return feat.top_values(read_txn_log(spark, data_dir), "ProductCategory", 10)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored rows by TransactionId (code-point order), then ingest_ts."""
    return read_txn_log(spark, data_dir).orderBy("TransactionId", "ingest_ts").limit(5)


def monthly_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM and fraud features of every known customer as they stood at each month's end, to train on history."""
    return monthly_features(read_txn_log(spark, data_dir))

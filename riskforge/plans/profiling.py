"""Profiling jobs over the landed transaction log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import features as feat
from riskforge.operators import profiling as prof
from riskforge.sources.tables import EVENT_TIME, read_txn_log, with_event_time


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its position, type and number of present values."""
    return prof.table_overview(read_txn_log(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share for each column that has missing values (NULL, or NaN in doubles)."""
    return prof.missing_report(read_txn_log(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric column."""
    return prof.describe_numeric(read_txn_log(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric with approximate quartiles, for logs too large for exact ones."""
    return prof.approx_describe(read_txn_log(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the non-missing transaction amounts."""
    return prof.amount_histogram(read_txn_log(spark, data_dir), "Amount", 50)


def fraud_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud flag and their share of all rows."""
    return prof.fraud_balance(read_txn_log(spark, data_dir))


def amount_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transaction amount for fraud and non-fraud rows."""
    return prof.amount_by_flag(read_txn_log(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows per UTC calendar day of the event time."""
    return prof.daily_volume(with_event_time(read_txn_log(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return prof.correlation_matrix(read_txn_log(spark, data_dir))


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of Amount and Value."""
    return prof.boxplot_outliers(read_txn_log(spark, data_dir))


def approx_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """boxplot_outliers with approximate quartiles, for very large logs."""
    return prof.approx_boxplot(read_txn_log(spark, data_dir))


REPORT_SCHEMA = "section string, item string, metric string, value double, text string"


def _long(df: DataFrame, section: str, item_col: str | None, metrics: list[str], text_col: str | None = None) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    text = F.col(text_col).cast("string") if text_col else F.lit(None).cast("string")
    structs = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ]
    return df.select(
        F.lit(section).alias("section"), item.alias("item"), text.alias("text"), F.explode(F.array(*structs)).alias("m")
    ).select("section", "item", "m.metric", "m.value", "text")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling notebook as one long table: section, item, metric, value, text.

    Sections: overview, missing, describe, histogram, fraud_balance,
    amount_by_fraud, top_categories, daily_volume, correlation and boxplot.
    Overview, missing values, describe statistics and correlations share one
    aggregation pass, describe statistics and boxplots their quartiles; the other sections are their own small aggregations,
    and Parquet column pruning keeps each pass to the columns it reads.
    """
    log = read_txn_log(spark, data_dir)
    timed = with_event_time(log)
    shared = prof.global_profiles(log)
    parts = [
        _long(shared["overview"], "overview", "column_name", ["position", "present", "total_rows"], "spark_type"),
        _long(shared["missing"], "missing", "column_name", ["missing", "percent"]),
        _long(shared["describe"], "describe", "column_name", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long(prof.amount_histogram(log), "histogram", "bin", ["lower", "upper", "transactions"]),
        _long(prof.fraud_balance(log), "fraud_balance", "FraudResult", ["rows", "percent"]),
        _long(prof.amount_by_flag(log), "amount_by_fraud", "FraudResult", ["mean_amount"]),
        _long(feat.top_values(log, "ProductCategory", 10), "top_categories", "rank", ["transactions"], "ProductCategory"),
        _long(prof.daily_volume(timed.select(EVENT_TIME)), "daily_volume", "date", ["rows"]),
        _long(
            shared["correlation"].withColumn("pair", F.concat_ws("|", "col_a", "col_b")),
            "correlation",
            "pair",
            ["corr"],
        ),
        _long(
            shared["boxplot"],
            "boxplot",
            "column_name",
            ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)

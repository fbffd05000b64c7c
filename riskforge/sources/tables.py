"""Readers for the transaction feed and the tables derived from it.

Tables live as ``<name>.parquet`` under a data folder given by the caller.
Readers never infer schemas from data they cannot see; Parquet carries its
own schema and CSV readers take a declared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskforge.functions.numeric import nan_to_null
from riskforge.functions.timestamps import parse_event_time

# Columns of a transaction as exported by the source system, in export order.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("TransactionId", StringType()),
        StructField("CustomerId", StringType()),
        StructField("TransactionStartTime", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Value", DoubleType()),
        StructField("ProductCategory", StringType()),
        StructField("ChannelId", StringType()),
        StructField("FraudResult", IntegerType()),
    ]
)

KEY = "CustomerId"
LABEL = "is_high_risk"
EVENT_TIME = "event_time"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transaction feed, as stored."""
    return read_table(spark, data_dir, "txn_log")


def read_transactions_csv(spark: SparkSession, path: str, schema: StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """A headed CSV of transactions with a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_feature_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headed feature or labelled table written as CSV.

    Its columns follow the data (one per category and channel), so without a
    declared ``schema`` the types are inferred - the one reader here that
    opts into inference, and only for these small per-customer tables.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Writes a headed CSV that keeps text verbatim.

    Spark's CSV writer trims leading and trailing blanks by default, which
    would merge keys such as 'C1' and 'C1 '; both trims are switched off.
    """
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_event_time(df: DataFrame, text_col: str = "TransactionStartTime") -> DataFrame:
    """Adds ``event_time``: the parsed UTC instant of the text event time.

    A column that is already a timestamp is taken as it is.
    """
    dtype = df.schema[text_col].dataType
    if isinstance(dtype, StringType):
        return df.withColumn(EVENT_TIME, parse_event_time(text_col))
    return df.withColumn(EVENT_TIME, F.col(text_col).cast(TimestampType()))


def transactions_for_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` and the columns the customer features need, with event time parsed and NaN amounts missing.

    Selecting early lets the Parquet scan read only these columns.
    """
    out = with_event_time(df) if EVENT_TIME not in df.columns else df
    return out.select(
        *(keep or []),
        KEY,
        EVENT_TIME,
        nan_to_null("Amount").alias("Amount"),
        "FraudResult",
        "ProductCategory",
        "ChannelId",
    )


def feature_columns(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in df.columns if c not in (key, label)]

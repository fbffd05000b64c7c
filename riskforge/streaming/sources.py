"""Streaming sources: landing folders with declared schemas (no inference on a stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Schema of the landed transaction feed.
LANDED_SCHEMA = StructType(
    [
        StructField("TransactionId", StringType()),
        StructField("CustomerId", StringType()),
        StructField("TransactionStartTime", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Value", DoubleType()),
        StructField("ProductCategory", StringType()),
        StructField("ChannelId", StringType()),
        StructField("FraudResult", IntegerType()),
        StructField("batch_id", LongType()),
        StructField("ingest_ts", TimestampType()),
    ]
)

# Schema of scoring requests as received.
REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_to_end(query) -> None:
    """Waits for an available-now query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id of the streaming query that owns ``checkpoint_dir``; a new checkpoint has a new id."""
    return spark.read.schema("id string").json(f"{checkpoint_dir}/metadata").first()["id"]

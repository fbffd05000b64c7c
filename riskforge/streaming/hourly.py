"""Transactions and confirmed frauds per hour, each hour published once and for good.

A row is in time if it lands within a day of its event time. So an hour can be closed once the feed has reached a landing
time a day after the hour's end: no later row can belong to it. Progress is measured by landing time alone, so an event
time far in the future closes nothing.

Every micro-batch stores its rows, the hours it closed and the first hour still open, each as a partition that a replay
replaces. Files must land in order of ``ingest_ts``. A row that lands too late, has no event time, or belongs to an hour
already published is set aside and kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.timestamps import MICROS_PER_DAY, MICROS_PER_HOUR
from riskforge.sources.batches import read_batches, write_batches
from riskforge.sources.tables import EVENT_TIME, with_event_time
from riskforge.streaming.sources import LANDED_SCHEMA, landing_stream, query_id, run_to_end

MAX_DELAY = MICROS_PER_DAY
BEFORE_ALL_HOURS = -(10**9)  # hours are numbered from 1970


def _hour_number(ts: str) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR).cast("long")


def _first_open_hour(spark: SparkSession, table_dir: str, epoch: int, stream: str) -> int:
    """Where the micro-batch before ``epoch`` left off. A table takes one stream only, as its hours are final."""
    known = read_batches(spark, f"{table_dir}/progress/epoch={max(epoch - 1, 0)}")
    last = None if known is None else known.first()
    if (last is None and epoch > 0) or (last is not None and last["stream"] != stream):
        raise ValueError(f"{table_dir} holds the hours of another checkpoint")
    return BEFORE_ALL_HOURS if epoch == 0 else last["open_hour"]


def _counts(spark: SparkSession, table_dir: str, start: int, end: int | None = None) -> DataFrame:
    """Counts of the stored hours from ``start`` up to ``end``; a repeated transaction counts as it first landed."""
    rows = spark.read.parquet(f"{table_dir}/landed").where((F.col("day") >= start // 24) & (F.col("hour_number") >= start))
    if end is not None:
        rows = rows.where((F.col("day") <= end // 24) & (F.col("hour_number") < end))
    once = rows.groupBy("TransactionId", EVENT_TIME, "hour_number").agg(F.min_by("FraudResult", "ingest_ts").alias("fraud"))
    counted = once.groupBy("hour_number").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.coalesce("fraud", F.lit(0))).cast("long").alias("fraud_count")
    )
    return counted.select(F.timestamp_micros(F.col("hour_number") * MICROS_PER_HOUR).alias("hour"), "transactions", "fraud_count")


def count_batch(table_dir: str, rows: DataFrame, epoch: int, stream: str) -> None:
    """Stores micro-batch ``epoch`` and publishes the hours that it closes."""
    spark = rows.sparkSession
    open_hour = _first_open_hour(spark, table_dir, epoch, stream)
    timed = with_event_time(rows).withColumn("hour_number", _hour_number(EVENT_TIME))
    counts = (F.unix_micros("ingest_ts") - F.unix_micros(EVENT_TIME) <= MAX_DELAY) & (F.col("hour_number") >= open_hour)
    # Rows that are set aside have no day.
    landed = timed.withColumn("epoch", F.lit(epoch)).withColumn("day", F.when(counts, F.floor(F.col("hour_number") / 24)))
    write_batches(landed, f"{table_dir}/landed", ["epoch", "day"])
    stored = read_batches(spark, f"{table_dir}/landed/epoch={epoch}")
    reached = None if stored is None else stored.agg(F.unix_micros(F.max("ingest_ts"))).first()[0]
    now_open = open_hour if reached is None else max(open_hour, (reached - MAX_DELAY) // MICROS_PER_HOUR)
    if now_open > open_hour:
        write_batches(_counts(spark, table_dir, open_hour, now_open).withColumn("epoch", F.lit(epoch)), f"{table_dir}/hours", ["epoch"])
    progress = spark.createDataFrame([(epoch, stream, now_open)], "epoch int, stream string, open_hour bigint")
    write_batches(progress, f"{table_dir}/progress", ["epoch"])


def run_hourly_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Processes every file landed so far, then stops; restarting resumes from the checkpoint."""
    query = (
        landing_stream(spark, landing_dir, LANDED_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda rows, epoch: count_batch(table_dir, rows, epoch, query_id(spark, checkpoint_dir)))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def hourly_frauds(spark: SparkSession, table_dir: str, ended: bool = False) -> DataFrame:
    """The published hours; when the feed has ``ended``, also those that were still open."""
    progress = read_batches(spark, f"{table_dir}/progress")
    if progress is None:
        raise FileNotFoundError(f"no hourly counts at {table_dir}")
    published = read_batches(spark, f"{table_dir}/hours")
    columns = ["hour", "transactions", "fraud_count"]
    if not ended:
        return spark.createDataFrame([], "hour timestamp, transactions bigint, fraud_count bigint") if published is None else published.select(columns)
    rest = _counts(spark, table_dir, progress.agg(F.max("open_hour")).first()[0])
    return rest if published is None else published.select(columns).unionByName(rest)


def rows_set_aside(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed rows that no hour counts."""
    return spark.read.parquet(f"{table_dir}/landed").where(F.col("day").isNull()).select(*LANDED_SCHEMA.names)

"""Streaming upsert of the landed feed into the clean transaction table.

Every micro-batch is reduced to one row per version of a transaction and
stored as a partition of its own, which a replay after a crash replaces.
Reading the table merges the partitions by key: the row with the latest
``ingest_ts`` wins and each version counts once, so re-deliveries and exact
copies change nothing and corrections win. Late rows are merged whenever they arrive; nothing is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.cleaning import CLEAN_COLUMNS, staged_landing
from riskforge.sources.batches import read_batches, write_stream_batch
from riskforge.streaming.sources import LANDED_SCHEMA, landing_stream, query_id, run_to_end

KEY = "TransactionId"
VERSION = "ingest_ts"
_PAYLOAD = [c for c in CLEAN_COLUMNS if c not in (KEY, VERSION)]


def distinct_versions(rows: DataFrame) -> DataFrame:
    """One row per version of a transaction; rows that share key and version are copies."""
    return rows.groupBy(KEY, VERSION).agg(*[F.any_value(c, ignoreNulls=False).alias(c) for c in _PAYLOAD])


def merge_versions(rows: DataFrame) -> DataFrame:
    """The latest version of every transaction, and how many ``versions`` all micro-batches brought."""
    merged = distinct_versions(rows).groupBy(KEY).agg(
        F.max_by(F.struct(*_PAYLOAD, VERSION), F.col(VERSION)).alias("_latest"), F.count(VERSION).alias("versions")
    )
    return merged.select(KEY, "_latest.*", "versions")


def upsert_batch(table_dir: str, rows: DataFrame, epoch: int, stream: str) -> None:
    """Stores one micro-batch of landed rows as ``epoch`` of ``stream``."""
    write_stream_batch(distinct_versions(staged_landing(rows)), table_dir, stream, epoch)


def run_transaction_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Processes every file landed so far, then stops; restarting resumes from the checkpoint."""
    query = (
        landing_stream(spark, landing_dir, LANDED_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda rows, epoch: upsert_batch(table_dir, rows, epoch, query_id(spark, checkpoint_dir)))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table after the last micro-batch, with ``versions`` counted."""
    batches = read_batches(spark, table_dir)
    if batches is None:
        raise FileNotFoundError(f"no clean table at {table_dir}")
    return merge_versions(batches).select(*CLEAN_COLUMNS, "versions")

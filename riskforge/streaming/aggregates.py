"""Streaming aggregates kept current as transactions land: per-customer measures and daily volume.

Both use Spark's state store: a streaming ``groupBy`` holds each group's
running aggregate, checkpointed with the query, and emits the groups a
micro-batch changed (update mode). Those rows are stored as the partition of
that micro-batch, and a read keeps the row written last per key; a replayed
micro-batch replaces itself, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.timestamps import utc_date
from riskforge.operators.features import block_aggregations, finish_blocks
from riskforge.sources.batches import latest_rows, read_batches, write_stream_batch
from riskforge.sources.tables import EVENT_TIME, KEY, transactions_for_features
from riskforge.streaming.sources import LANDED_SCHEMA, landing_stream, query_id, run_to_end

BLOCKS = ("rfm", "fraud")


def _stored(spark: SparkSession, table_dir: str, keys: list[str], values: list[str] | None = None) -> DataFrame:
    """The current row per key; naming the ``values`` that are needed spares reading and moving the others."""
    batches = read_batches(spark, table_dir)
    if batches is None:
        raise FileNotFoundError(f"no stored aggregates at {table_dir}")
    return latest_rows(batches if values is None else batches.select(*keys, *values, "written_at", "epoch"), keys)


def snapshot_of_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: the latest event time of the whole stream, in microseconds since 1970."""
    return _stored(spark, table_dir, [KEY], ["_last_time"]).agg(F.unix_micros(F.max("_last_time")).alias("snapshot"))


def _run_upsert_stream(aggregated: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda rows, epoch: write_stream_batch(rows, table_dir, query_id(rows.sparkSession, checkpoint_dir), epoch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def run_customer_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keeps raw RFM and fraud aggregates per customer.

    Rows without a customer form one more group, so the latest event time of
    the whole stream - the recency snapshot - is kept as well.
    """
    tx = transactions_for_features(landing_stream(spark, landing_dir, LANDED_SCHEMA, max_files_per_trigger))
    aggregated = tx.groupBy(KEY).agg(*block_aggregations(BLOCKS))
    _run_upsert_stream(aggregated, table_dir, checkpoint_dir)


def customer_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    """RFM and fraud features per customer, with recency against the whole stream's snapshot."""
    snapshot = snapshot_of_stream(spark, table_dir).first()["snapshot"]
    return finish_blocks(_stored(spark, table_dir, [KEY]).where(F.col(KEY).isNotNull()), snapshot, BLOCKS)


def run_daily_volume_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Rows per UTC event date; a late row updates its day whenever it lands. The state is one small row per day."""
    tx = landing_stream(spark, landing_dir, LANDED_SCHEMA, max_files_per_trigger)
    timed = transactions_for_features(tx).select(EVENT_TIME).where(F.col(EVENT_TIME).isNotNull())
    counts = timed.groupBy(utc_date(EVENT_TIME).alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    _run_upsert_stream(counts, table_dir, checkpoint_dir)


def daily_volume_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stored(spark, table_dir, ["date"]).select("date", "rows")

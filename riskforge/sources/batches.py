"""Tables that grow batch by batch, where a batch that is written again replaces itself.

Every batch is a Parquet partition of its own, named by its number. A job that was stopped can therefore simply repeat
its last batch: nothing is counted twice. Readers reduce the batches to one row per key with an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batches(rows: DataFrame, path: str, by: list[str]) -> None:
    """Writes ``rows`` under ``path`` as one partition per value of ``by``; other partitions stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches under ``path``, or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_stream_batch(rows: DataFrame, path: str, stream: str, epoch: int) -> None:
    """Stores micro-batch ``epoch`` of a stream; ``stream`` tells several streams into one table apart."""
    named = rows.withColumn("written_at", F.current_timestamp()).withColumn("stream", F.lit(f"s-{stream}")).withColumn("epoch", F.lit(epoch))
    write_batches(named, path, ["stream", "epoch"])


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that was written last."""
    payload = [c for c in batches.columns if c not in (*keys, "written_at", "stream", "epoch")]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct("written_at", "epoch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])

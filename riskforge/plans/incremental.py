"""Batch-by-batch refresh of the customer feature table from the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators.incremental import BATCH, batch_state, features_from_state
from riskforge.sources.batches import read_batches, write_batches
from riskforge.sources.tables import read_txn_log
from riskforge.sources.workspace import new_output_dir


def run_refresh(spark: SparkSession, log: DataFrame, state_dir: str) -> int | None:
    """Stores the state of every landing batch from the first one that is missing on; returns the last batch.

    On a live feed that is the newest batch. A backlog is worked off in one job, which still stores each batch on its
    own. Should a job be stopped while it stores many, those after the first missing one are simply stored again.
    The filter on ``batch_id`` reaches the Parquet scan, so rows of older batches are not read.
    """
    stored = read_batches(spark, state_dir)
    known = log.select(BATCH).distinct()
    pending = known if stored is None else known.join(stored.select(BATCH).distinct(), BATCH, "left_anti")
    first = pending.agg(F.min(BATCH)).first()[0]
    if first is not None:
        # Each batch becomes one file, and a fixed number of tasks shares the batches. The landed rows are dealt to them as
        # they are: a batch holds few rows per customer, so its state is larger than they are.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_batches(batch_state(log.where(F.col(BATCH) >= first).repartition(tasks, BATCH)), state_dir, [BATCH])
    return known.agg(F.max(BATCH)).first()[0]


def current_features(spark: SparkSession, state_dir: str, batch: int | None = None) -> DataFrame:
    """The feature table after landing batch ``batch``, or after the last one stored under ``state_dir``."""
    stored = read_batches(spark, state_dir)
    if stored is None:
        raise FileNotFoundError(f"no feature state at {state_dir}")
    return features_from_state(stored if batch is None else stored.where(F.col(BATCH) <= batch))


def incremental_feature_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refreshes the feature table over the whole feed in landing-batch order; the final table equals a full rebuild."""
    base = new_output_dir(spark, "incremental_features", out_dir)
    run_refresh(spark, read_txn_log(spark, data_dir), base)
    return current_features(spark, base)

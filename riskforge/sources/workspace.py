"""Where jobs put the tables, bundles and stream checkpoints they write.

Outputs go under the shared folder named by the session's checkpoint
directory (``spark.checkpoint.dir``), so every executor and a restarted
driver can see them. Each run writes into a fresh folder of its own and, when
all of it is complete, publishes where its outputs are. Readers take the
latest published copy, so a run that fails half-way changes nothing for them,
and nothing that another run made is deleted.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "run string, data_dir string, output string, location string, row_count bigint, column_count int"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured. In local mode, where every task runs
    on this machine, a private temporary folder is set when none is given.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the driver and all executors"
        )
    folder = tempfile.mkdtemp(prefix="riskforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run's copy of ``name``."""
    return f"{shared_dir(spark, name, base)}/{run_id()}"


def shared_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """The folder ``name`` that all runs share."""
    return f"{(base or f'{checkpoint_dir(spark)}/riskforge').rstrip('/')}/{name}"


def publish(spark: SparkSession, data_dir: str, outputs: dict[str, tuple[str, int, int]], base: str | None = None) -> None:
    """Makes finished outputs current for the readers of ``data_dir``, all of them at once.

    ``outputs`` maps each name to its location, row count and column count.
    """
    run = run_id()
    rows = [(run, data_dir.rstrip("/"), name, *about) for name, about in outputs.items()]
    spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").json(shared_dir(spark, "published", base))


def current_outputs(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The latest published copy of every output made from ``data_dir``."""
    try:
        known = spark.read.schema(PUBLISHED).json(shared_dir(spark, "published", base))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], PUBLISHED)
    about = F.struct("location", "row_count", "column_count")
    latest = known.where(F.col("data_dir") == data_dir.rstrip("/")).groupBy("output").agg(F.max_by(about, "run").alias("_latest"))
    return latest.select("output", "_latest.*")


def current_location(spark: SparkSession, data_dir: str, output: str, base: str | None = None) -> str | None:
    """Where the current copy of ``output`` is, or None before the first."""
    row = current_outputs(spark, data_dir, base).where(F.col("output") == output).first()
    return row["location"] if row else None

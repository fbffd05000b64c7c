"""Streaming scoring of requests with the saved bundle.

The bundle is loaded once, before the queries start, and a missing bundle
stops the job before it begins. A request delivered twice is scored once:
the state store remembers every request id seen, so no repeat gets through
and no request is ever dropped for arriving late. Requests are validated
before repeats go, so that each body is parsed once. Valid requests go to the score sink and rejects, with their
errors, to a sink of their own; both are Spark's file sinks, whose commit
log makes their output exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import requests as rq
from riskforge.operators.scoring import load_bundle, score
from riskforge.streaming.sources import REQUEST_SCHEMA, landing_stream, run_to_end


def run_request_stream(
    spark: SparkSession,
    landing_dir: str,
    bundle_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    bundle = load_bundle(bundle_path)
    stream = landing_stream(spark, landing_dir, REQUEST_SCHEMA, max_files_per_trigger)
    checked = rq.validate(stream.select("request_id", "body")).dropDuplicates(["request_id"])
    valid = checked.where(F.size("errors") == 0).select("request_id", *rq.REQUEST_FIELDS)
    scores = score(bundle, valid, keep=["request_id"])
    rejects = checked.where(F.size("errors") > 0).select("request_id", "errors")
    queries = [
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{output_dir}/{name}")
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .trigger(availableNow=True)
        .start()
        for name, df in (("scores", scores), ("rejects", rejects))
    ]
    for q in queries:
        run_to_end(q)


def scored_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/scores")


def rejected_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/rejects")

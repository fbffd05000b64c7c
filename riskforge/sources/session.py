"""Session settings these jobs are tuned for.

Jobs never change the settings of the session they are given. For a new
session, ``configure`` applies what the plans here rely on at scale:

* adaptive execution, so shuffle partitions are coalesced to the data actually
  produced and joins switch to broadcast when a side turns out small;
* skew-join splitting, so a key holding a large share of rows is spread over
  several tasks on the join side (aggregations combine map-side anyway);
* an initial shuffle width sized for the cluster, and input splits of about
  ``split_mb`` so every scan task fits comfortably in executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(
    builder: SparkSession.Builder, shuffle_partitions: int = 2000, split_mb: int = 128, advisory_mb: int = 128
) -> SparkSession.Builder:
    """Adds the recommended settings to a session builder."""
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{advisory_mb}m")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", f"{split_mb}m")
        .config("spark.sql.session.timeZone", "UTC")
    )

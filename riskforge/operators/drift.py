"""How far the distribution of each feature differs between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import round_half_even


def _value_counts(rows: DataFrame, features: list[str], places: int, left: int) -> DataFrame:
    """Rows per feature and rounded value; NULL and NaN are left out."""
    values = [F.struct(F.lit(c).alias("feature"), round_half_even(F.col(f"`{c}`").cast("double"), places).alias("value")) for c in features]
    long = rows.select(F.inline(F.array(*values))).where(F.col("value").isNotNull() & ~F.isnan("value"))
    n = F.count(F.lit(1))
    return long.groupBy("feature", "value").agg((n * left).alias("left"), (n * (1 - left)).alias("right"))


def distribution_distance(left: DataFrame, right: DataFrame, features: list[str], staging_dir: str, places: int = 6) -> DataFrame:
    """Per feature: value counts of both sides, and the largest gap between their cumulative shares.

    The gap (the Kolmogorov-Smirnov distance) is NULL if a side has no values.
    Distinct values are dealt by range into a staged table; running counts
    then need only each range's rows and the small table of range totals, so
    no feature is gathered in one task.
    """
    spark = left.sparkSession
    both = _value_counts(left, features, places, 1).unionByName(_value_counts(right, features, places, 0))
    counts = both.groupBy("feature", "value").agg(F.sum("left").alias("left"), F.sum("right").alias("right"))
    counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).write.parquet(staging_dir)
    counts = spark.read.parquet(staging_dir)

    ranges = counts.groupBy("feature", "range").agg(F.sum("left").alias("l"), F.sum("right").alias("r"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "lr"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "lr"],
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share_left = F.try_divide(F.col("l_before") + F.sum("left").over(up_to), F.col("l_all"))
    share_right = F.try_divide(F.col("r_before") + F.sum("right").over(up_to), F.col("r_all"))
    gaps = counts.join(starts, ["feature", "range"]).withColumn("gap", F.abs(share_left - share_right))
    found = gaps.groupBy("feature").agg(F.max("l_all").alias("l_all"), F.max("r_all").alias("r_all"), F.max("gap").alias("distance"))
    every = spark.createDataFrame([(c,) for c in features], "feature string")
    rows = [F.coalesce(c, F.lit(0)).alias(name) for c, name in (("l_all", "left_rows"), ("r_all", "right_rows"))]
    return every.join(found, "feature", "left").select("feature", *rows, "distance")

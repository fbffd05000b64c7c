"""Seeded stratified train/test split, stratified folds and balanced weights.

Rows are ordered within their class by the MD5 of ``'<seed>:' + key``. A
window over a whole class would send each class to a single task, so ranks
are computed in hash-prefix buckets instead: the bucket counts (a table of
classes x 16^prefix rows) give each bucket's starting offset, and a window
only orders the rows inside one bucket. MD5 is uniform, so the buckets are
even and no bucket grows with skew in the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.sources.tables import KEY, LABEL


def hash_order(key: str, seed: int) -> Column:
    """Lowercase hex MD5 of ``'<seed>:' + key``: the within-class order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


# Largest offsets table (classes x hash buckets) that is broadcast instead of joined by shuffle.
MAX_BROADCAST_OFFSETS = 1_000_000


def rank_within_class(
    df: DataFrame, label: str = LABEL, key: str = KEY, seed: int = 42, prefix_chars: int = 3, classes: int | None = None
) -> DataFrame:
    """Adds ``rank``: 0-based position within the row's class by (hash, key).

    The offsets table has at most ``classes`` x 16^prefix_chars rows; it is
    broadcast when that bound is known and small enough.
    """
    h = hash_order(key, seed)
    staged = df.withColumn("_h", h).withColumn("_b", F.conv(F.substring("_h", 1, prefix_chars), 16, 10).cast("int"))
    counts = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    bounded = classes is not None and classes * 16**prefix_chars <= MAX_BROADCAST_OFFSETS
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        staged.join(F.broadcast(offsets) if bounded else offsets, [label, "_b"])
        .withColumn("rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_off")
    )


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class; a handful of rows, read on the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) shared by largest remainder, ties to the lower class."""
    n = sum(counts.values())
    size = math.ceil(test_fraction * n)
    classes = sorted(counts)
    quotas = {c: (size * counts[c]) // n for c in classes}
    left = size - sum(quotas.values())
    by_remainder = sorted(classes, key=lambda c: (-((size * counts[c]) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def value_of(mapping: dict, column: str) -> Column:
    """The value the literal ``mapping`` gives for each row's ``column``; a handful of entries."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(column))


def stratified_split(
    df: DataFrame, label: str = LABEL, key: str = KEY, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Adds ``split`` ('test' or 'train') and the within-class ``rank`` to every row."""
    quotas = holdout_quotas(class_counts(df, label), test_fraction)
    ranked = rank_within_class(df, label, key, seed, classes=len(quotas))
    return ranked.withColumn("split", F.when(F.col("rank") < value_of(quotas, label), "test").otherwise("train"))


def stratified_folds(split_df: DataFrame, label: str = LABEL, folds: int = 5) -> DataFrame:
    """Training rows with ``fold``: their within-class rank among training rows, mod ``folds``."""
    quotas = {
        r[label]: r["q"]
        for r in split_df.groupBy(label).agg(F.count_if(F.col("split") == "test").alias("q")).collect()
    }
    return (
        split_df.where(F.col("split") == "train")
        .withColumn("fold", F.pmod(F.col("rank") - value_of(quotas, label), F.lit(folds)).cast("int"))
    )


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Adds ``weight`` = n / (classes * n_class), so each class weighs n / classes in total."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    weights = {c: n / (len(counts) * m) for c, m in counts.items()}
    return df.withColumn("weight", value_of(weights, label).cast("double"))


def label_distribution(df: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """Rows per label value and their share, overall or within each ``by`` group."""
    by = by or []
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("customers"))
    # The window runs over the aggregated counts only.
    total = F.sum("customers").over(Window.partitionBy(*by))
    return counts.select(*by, label, "customers", (F.lit(100.0) * F.col("customers") / total).alias("percent"))

"""Exact and approximate quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate merges every value of a column into a single buffer, which does not survive a
large table. ``exact_quantiles`` gets the same answer in a few distributed passes, whatever the size of the table and
however many rows share a value:

1. ``percentile_approx`` brackets each rank: the values at p - 2/accuracy and p + 2/accuracy enclose it.
2. One pass counts the rows below each bracket, and one counts the distinct values inside it.
3. Those values are cut into ranges, whose running counts show which range holds the rank; a running count inside that
   range finds the value. At most two values per quantile reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
RANGES = 1024


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Quantiles within rank error count / accuracy; one pass, partial aggregation."""
    if not columns:
        return {}
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        out[c] = [None if vals is None else float(v) for v in (vals or [None] * len(probabilities))]
    return out


@dataclass
class _Bracket:
    column: str
    low_rank: int
    high_rank: int
    low: float
    high: float

    def holds(self) -> Column:
        return F.col(self.column).cast("double").between(self.low, self.high)

    def range(self, value: Column) -> Column:
        """The range of a value inside the bracket; ranges rise with the values."""
        width = self.high - self.low
        if not 0 < width < math.inf:
            return F.lit(0).cast("long")
        return F.floor((value - self.low) / F.lit(width) * RANGES)


def _interpolate(v0: float, v1: float, frac: float) -> float:
    return v0 if frac == 0.0 or v0 == v1 else v0 + (v1 - v0) * frac


def _values_at_ranks(df: DataFrame, brackets: list[_Bracket]) -> dict[tuple[int, int], float]:
    """The value at the low and high rank of every bracket that encloses them."""
    below = df.agg(*[F.count_if(F.col(b.column).cast("double") < b.low).alias(f"b{k}") for k, b in enumerate(brackets)]).first()
    entries = [F.when(b.holds(), F.struct(F.lit(k).alias("k"), F.col(b.column).cast("double").alias("v"))) for k, b in enumerate(brackets)]
    inside = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).groupBy("e.k", "e.v").agg(F.count("*").alias("n"))

    def per_bracket(make) -> Column:
        return F.element_at(F.array(*[make(k, b) for k, b in enumerate(brackets)]), F.col("k") + 1)

    located = inside.withColumn("range", per_bracket(lambda k, b: b.range(F.col("v")))).persist()
    wanted = [F.lit(b.low_rank - below[k]) for k, b in enumerate(brackets)], [F.lit(b.high_rank - below[k]) for k, b in enumerate(brackets)]
    low, high = (F.element_at(F.array(*ranks), F.col("k") + 1) for ranks in wanted)

    def reaches(before: Column, n: Column) -> Column:
        return ((before <= low) & (low < before + n)) | ((before <= high) & (high < before + n))

    try:
        ranges = located.groupBy("k", "range").agg(F.sum("n").alias("m"))
        ranges = ranges.withColumn("start", F.sum("m").over(Window.partitionBy("k").orderBy("range")) - F.col("m"))
        ranges = ranges.where(reaches(F.col("start"), F.col("m"))).select("k", "range", "start")
        running = F.col("start") + F.sum("n").over(Window.partitionBy("k", "range").orderBy("v")) - F.col("n")
        found = located.join(ranges, ["k", "range"]).withColumn("before", running).where(reaches(F.col("before"), F.col("n"))).collect()
    finally:
        located.unpersist()
    out = {}
    for row in found:
        bracket = brackets[row.k]
        for rank in (bracket.low_rank, bracket.high_rank):
            if row.before <= rank - below[row.k] < row.before + row.n:
                out[row.k, rank] = row.v
    return out


def exact_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Exact quantiles with linear interpolation at position p * (n - 1).

    ``df`` should already have NaN mapped to NULL; NULLs are ignored. A
    column without values gives None for every probability.
    """
    result: dict[str, list[float | None]] = {c: [None] * len(probabilities) for c in columns}
    pending = [(c, j) for c in columns for j in range(len(probabilities))]
    slack = 2.0 / accuracy
    while pending:
        used = sorted({c for c, _ in pending}, key=columns.index)
        bounds = F.array(*[F.lit(max(0.0, p - slack)) for p in probabilities], *[F.lit(min(1.0, p + slack)) for p in probabilities])
        first = df.agg(
            *[F.count(c).alias(f"n{i}") for i, c in enumerate(used)],
            *[F.percentile_approx(F.col(c).cast("double"), bounds, accuracy).alias(f"b{i}") for i, c in enumerate(used)],
        ).first()
        brackets, places = [], []
        for c, j in pending:
            n, ends = first[f"n{used.index(c)}"], first[f"b{used.index(c)}"]
            if n:
                position = probabilities[j] * (n - 1)
                places.append((c, j, position))
                brackets.append(_Bracket(c, math.floor(position), math.ceil(position), ends[j], ends[len(probabilities) + j]))
        values = _values_at_ranks(df, brackets) if brackets else {}
        pending = []
        for k, (c, j, position) in enumerate(places):
            low, high = (values.get((k, rank)) for rank in (brackets[k].low_rank, brackets[k].high_rank))
            if low is None or high is None:  # outside the bracket, so look again in a wider one
                pending.append((c, j))
            else:
                result[c][j] = _interpolate(low, high, position - brackets[k].low_rank)
        slack *= 10
    return result

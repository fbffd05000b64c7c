"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens, raised to an exponent from 0 (all sources equal) to 1 (as they are),
and normalised. Bisection finds the largest exponent at which the weights reach a target entropy. A source that would
repeat its documents too often stops at a limit, and the others share the rest. The weights are realised in blocks of a fixed token
budget: every repetition of a source is a new random permutation of its documents, and each block takes the next
documents of every source up to its share of the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.staging import staged

PASSES = 6
BRANCHES = 16
GROUP_ROWS = 5000
BLOCK_PARTS = 16


def word_count(text: str) -> Column:
    """Words of a text as its token count; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _entropies(shares: DataFrame, exponents: list[float]) -> list[float]:
    """Per exponent, the entropy of its weights."""
    sums = []
    for k, a in enumerate(exponents):
        power = F.pow("share", F.lit(a))
        sums += [F.sum(power).alias(f"z{k}"), F.sum(power * a * F.log("share")).alias(f"e{k}")]
    row = shares.agg(*sums).first()
    return [math.log(row[f"z{k}"]) - row[f"e{k}"] / row[f"z{k}"] for k in range(len(exponents))]


def find_exponent(shares: DataFrame, target_entropy: float) -> float:
    """The largest exponent whose weights reach ``target_entropy``.

    ``shares`` holds a positive ``share`` per source; each pass over it tries several exponents at once, so the
    interval shrinks sixteenfold.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / BRANCHES for k in range(1, BRANCHES + 1)]
        reached = [entropy >= target_entropy for entropy in _entropies(shares, tried)]
        first = reached.index(False) if False in reached else BRANCHES
        low, high = ([low] + tried)[first], tried[min(first, BRANCHES - 1)]
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    source: str = "source",
    key: str = "doc_id",
    entropy_share: float = 0.95,
    max_repeats: float = 2.0,
    block_tokens: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Repeats documents so that the sources' tokens follow the mix, and deals them into blocks.

    ``entropy_share`` is the target entropy as a share of that of equal sources; a source that cannot fill an equal
    share within ``max_repeats`` counts there as the part of a source that it fills. Every document occurs at least
    once; a source whose weight exceeds its share starts over, in a new order, until its budget is used, and its
    documents occur ``max_repeats`` times at most (rounded up). Adds mix_copy (from 0) and mix_block. Rows without a
    source form a source of their own. The rows of a source without tokens occur once, spread over the blocks.
    """
    rows = docs.drop("mix_copy", "mix_block").withColumn("_tokens", F.coalesce(tokens, F.lit(0)).cast("bigint"))
    totals = staged(rows.groupBy(F.col(source).alias("_source")).agg(F.sum("_tokens").alias("_all"), F.count("*").alias("_rows")), "source_totals")
    whole = totals.agg(F.sum("_all").alias("t"), F.count_if(F.col("_all") > 0).alias("n")).first()
    if not whole.t:
        return rows.drop("_tokens").withColumn("mix_copy", F.lit(0)).withColumn("mix_block", F.lit(0).cast("bigint"))
    shares = totals.where("_all > 0").withColumn("share", F.col("_all") / whole.t)
    sources = shares.agg(F.sum(F.least(F.lit(1.0), F.col("share") * max_repeats * whole.n)).alias("n")).first().n
    exponent = find_exponent(shares, entropy_share * math.log(max(1.0, sources)))
    least = shares.agg(F.min(F.pow("share", F.lit(exponent - 1))).alias("least")).first().least
    repeats = F.when(F.col("_all") > 0, F.least(F.lit(float(max_repeats)), F.pow(F.col("_all") / whole.t, F.lit(exponent - 1)) / least))
    mixed = totals.agg(F.sum(F.col("_all") * repeats).alias("t")).first().t
    plan = totals.select(
        "_source",
        "_all",
        F.ceil(F.col("_rows") / GROUP_ROWS).alias("_groups"),
        repeats.alias("_repeats"),
        (F.col("_all") * repeats / mixed * block_tokens).alias("_budget"),
    )

    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_source", F.struct("_source"))
    copies = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.coalesce("_repeats", F.lit(1.0)) - 1e-9).cast("int") - 1))
    dealt = joined.withColumn("mix_copy", F.explode(copies)).withColumn("_order", F.xxhash64(key, "mix_copy", F.lit(seed)))
    dealt = dealt.withColumn("_group", F.floor((F.col("_order") / 2.0**64 + 0.5) * F.col("_groups")))
    # A struct equals another with the same null in it, so the join below finds its rows where the window left them.
    part = ["_source", "mix_copy", "_group"]
    before = Window.partitionBy("_source", "mix_copy").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*part).agg(F.sum("_tokens").alias("_sum"))
    starts = sums.select(*part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*part).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_inside", F.coalesce(F.sum("_tokens").over(inside), F.lit(0))).join(starts, part)
    place = F.col("mix_copy") * F.col("_all") + F.col("_start") + F.col("_inside")
    kept = placed.where((F.col("mix_copy") == 0) | (place < F.col("_repeats") * F.col("_all")))
    any_block = F.pmod("_order", F.lit(math.ceil(whole.t / block_tokens)))
    block = F.coalesce(F.floor(place / F.col("_budget")), any_block).alias("mix_block")
    return kept.select(*[c for c in rows.columns if c != "_tokens"], "mix_copy", block)


def lay_out_blocks(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Stores the rows of ``mix_sources`` block by block, in random order, so that a reader meets the sources mixed.

    A block is dealt in parts, each with the same mix, so that few blocks still keep many tasks busy.
    """
    order = F.xxhash64(key, "mix_copy")
    return mixed.repartition("mix_block", F.pmod(order, F.lit(BLOCK_PARTS))).sortWithinPartitions("mix_block", order)

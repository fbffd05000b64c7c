"""Linking rows inside groups, and joining links into components.

Rows of a group are compared in one task, so a group must have a bounded size: ``cells`` splits a larger one into
blocks and sends every pair of blocks to a task of its own. Only a spanning set of links leaves a task, at most one
fewer than its rows, however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.llm.staging import staged


def cells(group: list[Column], blocks: Column, member: Column) -> Column:
    """One key per cell that a member belongs to: its group where there is one block, else each pair with its block."""
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("bigint"), blocks - 1),
        lambda other: F.xxhash64(*group, F.least(own, other), F.greatest(own, other)),
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by their first column, with the row where each group begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0)
        if held and keys[-1] == held[0].column(0)[-1] and keys[0] == keys[-1]:
            held.append(batch)
            continue
        last = int(np.searchsorted(keys.to_numpy(), keys[-1].as_py()))
        held.append(batch.slice(0, last))
        yield _with_starts(held)
        held = [batch.slice(last)]
    if held:
        yield _with_starts(held)


def _with_starts(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)


def spanning_links(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from the first row of each connected set to its other rows; ``alike(i, rows)`` marks i's partners."""
    links, rest = [], np.arange(size)
    while len(rest) > 1:
        first, waiting, rest = int(rest[0]), [int(rest[0])], rest[1:]
        while waiting and len(rest):
            found = alike(waiting.pop(), rest)
            if found.any():
                partners = rest[found].tolist()
                links += [(first, p) for p in partners]
                waiting += partners
                rest = rest[~found]
    return links


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a, b), as (node, component), named by their smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger neighbours,
    then to its smaller ones. Chains shrink by half or more each time, and links stay as many as they were.
    """
    now = staged(_smaller_last(links), "links")
    while not _all_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _smaller_last(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        now = staged(_smaller_last(small), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which has none itself."""
    ends = links.groupBy("a").agg(F.count("*").alias("n"), F.lit(False).alias("centre"))
    centres = links.select(F.col("b").alias("a")).distinct().select("a", F.lit(1).alias("n"), F.lit(True).alias("centre"))
    return ends.unionByName(centres).groupBy("a").agg(F.sum("n").alias("n")).where("n > 1").isEmpty()


def _smaller_last(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

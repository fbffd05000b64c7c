"""Exact top-k search by inner product, with distributed histogram selection.

For a block of queries, every candidate is scored in its own partition. Score histograms, added up over all
partitions, show which bin holds each query's k-th best score; the next pass splits that bin, until it is one score
wide. A last pass keeps what lies above that score, and breaks ties at it by id.

Scores are never stored. A partition sends only the bins that hold its own best k candidates, so what is shuffled
depends on k and the number of partitions, and not on how many candidates share a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.staging import staged

BINS = 256
QUERY_BLOCK = 4096
_TILE = 4_000_000
# The largest double that converts to a 64-bit integer, and half the range of scores.
_LIMIT = 2.0**63 - 1024
_HALF = np.uint64(2**63)


def scaled_vectors(table: DataFrame, vector: str, key: str, scale: int = 256) -> DataFrame:
    """Vectors as whole numbers floor(scale * x); rows without a key, or with null or non-finite components, go."""
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), F.floor(v.cast("double") * scale).cast("double"))))
    return table.where(usable & F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), whole.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled with zeros, as those add nothing to a score."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    if len(column) and (sizes == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    for row, values in zip(out, column.to_pylist()):
        row[: len(values)] = values[:width]
    return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; one that doesn't fit 64 bits becomes the nearest that does."""
    about = queries @ vectors.T
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1]) < 2**53:
        return about.astype(np.int64)
    exact = queries.astype(np.int64) @ vectors.astype(np.int64).T
    # Integer products wrap around at 64 bits, which turns the sign of those that are just too large.
    outside = (np.abs(about) >= 1.5 * 2.0**63) | ((np.abs(about) > 2.0**62) & ((about < 0) != (exact < 0)))
    return np.where(outside, np.where(about < 0, -(2**63) + 1, 2**63 - 1), exact)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of scores (query, candidate), the candidates' ids, and which scores count: not a query with itself."""
    for batch in batches:
        rows = max(1, _TILE // max(1, len(ids)))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            vectors, own = _matrix(part.column(1), queries.shape[1]), part.column(0).to_numpy()
            yield inner_products(queries, vectors), own, ids[:, None] != own


def _rising(scores: np.ndarray) -> np.ndarray:
    """Scores as unsigned integers in the same order."""
    return scores.view(np.uint64) + _HALF


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each partition's best candidates at or above the k-th best score of every query in the block."""
    context = vectors.sparkSession.sparkContext
    sent = context.broadcast((ids, queries))
    reach = float(np.abs(queries).sum(axis=1).max(initial=0)) * (vectors.agg(F.max(F.array_max(F.transform("x", F.abs)))).first()[0] or 0)
    reach = min(2**63 - 1, int(1.001 * reach) + 1)
    shift = (2 * reach + 1).bit_length()
    low, above = np.full(len(ids), 2**63 - reach, dtype=np.uint64), np.zeros(len(ids), dtype=np.int64)
    while shift > 0:
        split = min(shift, BINS.bit_length() - 1)
        shift -= split
        bounds = context.broadcast((low, above, shift, 1 << split))

        def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (ids, queries), (low, above, shift, bins) = sent.value, bounds.value
            total = np.zeros((len(ids), BINS), dtype=np.int64)
            for scores, _, counts in _scores(batches, ids, queries):
                scores = _rising(scores)
                place = (scores - low[:, None]) >> np.uint64(shift)
                counts &= (scores >= low[:, None]) & (place < bins)
                place = place.astype(np.int64) + np.arange(len(ids))[:, None] * BINS
                total += np.bincount(place[counts], minlength=total.size).reshape(total.shape)
            query, place = np.nonzero((total > 0) & (_better(total) < (k - above)[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(total[query, place])], ["query", "bin", "n"])

        counted = vectors.mapInArrow(histogram, "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        total = np.zeros((len(ids), BINS), dtype=np.int64)
        for row in counted.collect():
            total[row.query, row.bin] = row.n
        better = _better(total)
        inside = (total > 0) & (better < (k - above)[:, None])
        kth = np.where(inside.any(axis=1), inside.argmax(axis=1), 0)
        low = low + (kth.astype(np.uint64) << np.uint64(shift))
        above = above + np.where(inside.any(axis=1), better[np.arange(len(ids)), kth], 0)
    bounds = context.broadcast((low, above))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), (low, above) = sent.value, bounds.value
        for scores, own, counts in _scores(batches, ids, queries):
            query, row = np.nonzero(counts & (_rising(scores) >= low[:, None]))
            value, found = scores[query, row], own[row]
            order = np.lexsort((found, -value, query))
            query, value, found = query[order], value[order], found[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            keep = place < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[keep]]), pa.array(found[keep]), pa.array(value[keep])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(best, "query_id bigint, vec_id bigint, score bigint")


def _better(histogram: np.ndarray) -> np.ndarray:
    """Per row and bin, the count in higher bins."""
    return np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1] - histogram


def top_k(table: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", key: str = "vec_id", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` marks, its own key excepted.

    Returns query_id, rank (from 1), vec_id and score, with ties to the smaller vec_id; fewer than ``k`` if there are
    no more candidates. Scores are exact as long as their terms fit 64 bits; beyond that they count as the largest or
    smallest 64-bit score. Vectors that are null or hold null or non-finite components take no part. A shorter vector
    counts as filled up with zeros. Rows that repeat a key are separate candidates; as queries they count once.
    """
    vectors = scaled_vectors(table, vector, key, scale)
    queries = scaled_vectors(table.where(is_query), vector, key, scale).groupBy("id").agg(F.min("x").alias("x"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        width = max((len(r.x) for r in rows), default=0)
        matrix = np.array([r.x + [0.0] * (width - len(r.x)) for r in rows]).reshape(len(rows), width)
        if rows:
            found.append(staged(_search_block(vectors, np.array([r.id for r in rows]), matrix, k), "best_of_block"))
    if not found:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    every = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked))
    return every.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate documents by word shingles.

Every text is reduced to its set of distinct word shingles and a MinHash signature of that set. Texts with equal
sets are one text from then on. The rest goes in two steps:

1. Candidates. Each text is posted under the values of its first signature coordinates. Two texts that are similar
   enough agree in at least ``agreeing`` of all coordinates, so they share one of the first
   ``coordinates - agreeing + 1``: the others need no postings. Texts under one value are compared by the number of
   coordinates in which they agree, and a text that is already linked is skipped.
2. Proof. Texts that are connected by candidate links are compared again, on their full sets.

A pair at the threshold fails to become a candidate about once in a million times; nothing else is left to chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.groups import cells, components, spanning_links, whole_groups
from riskforge.llm.staging import staged
from riskforge.llm.words import hashed_words, shingles

COORDINATES = 32
LISTED_TEXTS = 2000
LISTED_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 2**63, COORDINATES, dtype=np.uint64)


def agreeing_coordinates(percent: int, deviations: float = 5.0) -> int:
    """Coordinates in which texts of ``percent`` similarity agree, less five standard deviations."""
    share = percent / 100
    return max(1, int(COORDINATES * share - deviations * (COORDINATES * share * (1 - share)) ** 0.5))


def _sets(column: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingles of every text, upper and lower A-Z alike, in lists of successive texts."""
    for batch in hashed_words(column, fold_case=True):
        hashes, first = shingles(batch, words)
        yield [np.unique(hashes[low:high]) for low, high in zip(first[:-1], first[1:])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash coordinates of every set, as 31-bit integers; those of an empty set are 0."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.zeros((len(sets), COORDINATES), dtype=np.int32)
    if sizes.any():
        values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[sizes > 0]
        for k in range(COORDINATES):
            least = np.minimum.reduceat((values ^ _SHIFTS[k]) * _FACTORS[k], starts)
            out[sizes > 0, k] = least >> np.uint64(33)
    return out


def signatures(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """Per document: the size and digest of its shingle set, the set's signature, and one byte of each coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parts = [], [], [np.empty((0, COORDINATES), np.int32)]
            for sets in _sets(batch.column(1), words):
                sizes += [len(s) for s in sets]
                digests += [hashlib.md5(s.tobytes()).digest() for s in sets]
                parts.append(_signatures(sets))
            values = np.concatenate(parts)
            marks = (values & 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(list(values), pa.list_(pa.int32())),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "signature", "marks"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "doc_id bigint, n_shingles bigint, digest binary, signature array<int>, marks binary")


def candidate_links(texts: DataFrame, agreeing: int) -> DataFrame:
    """Links (a, b) that connect every two texts agreeing in ``agreeing`` coordinates or more."""
    first = F.slice("signature", 1, COORDINATES - agreeing + 1)
    posted = texts.select("doc_id", "marks", F.posexplode(first).alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / LISTED_TEXTS)
    listed = posted.join(lists, ["coordinate", "value"]).select(
        F.explode(cells([F.col("coordinate"), F.col("value")], blocks, F.col("doc_id"))).alias("cell"), "doc_id", "marks"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            docs = table.column(1).to_numpy()
            marks = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
            a, b = [], []
            for low, high in zip(starts, [*starts[1:], len(docs)]):
                own = marks[low:high]
                if high - low == 2:
                    if (own[0] == own[1]).sum() >= agreeing:
                        a.append(low)
                        b.append(low + 1)
                elif high - low > 2:
                    for x, y in spanning_links(high - low, lambda i, rows: (own[rows] == own[i]).sum(axis=1) >= agreeing):
                        a.append(low + x)
                        b.append(low + y)
            yield pa.RecordBatch.from_arrays([pa.array(docs[a] if a else [], pa.int64()), pa.array(docs[b] if b else [], pa.int64())], ["a", "b"])

    return listed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint")


def proven_links(docs: DataFrame, members: DataFrame, text: str, key: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each cluster whose full shingle sets are similar enough.

    ``members`` holds doc_id, cluster and n_shingles. A cluster whose sets are too large for one task is split.
    """
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    placed = members.join(weights, "cluster").select(
        "doc_id", "marks", F.explode(cells([F.col("cluster")], F.ceil(F.col("weight") / LISTED_SHINGLES), F.col("doc_id"))).alias("cell")
    )
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    gathered = texts.join(placed, "doc_id").select("cell", "doc_id", "text", "marks")
    agreeing = agreeing_coordinates(percent)

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            docs = table.column(1).to_numpy()
            marks = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(-1, COORDINATES)
            a, b = [], []
            for low, high in zip(starts, [*starts[1:], len(docs)]):
                found = [s for sets in _sets(table.column(2).slice(low, high - low).combine_chunks(), words) for s in sets]
                for x, y in _similar(found, marks[low:high], percent, agreeing):
                    a.append(docs[low + x])
                    b.append(docs[low + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return gathered.repartition("cell").sortWithinPartitions("cell").mapInArrow(prove, "a bigint, b bigint")


def _similar(sets: list[np.ndarray], marks: np.ndarray, percent: int, agreeing: int) -> list[tuple[int, int]]:
    """Spanning links between sets whose intersection is at least ``percent`` of their union; empties ``sets``."""
    sizes = np.array([len(s) for s in sets])
    distinct = np.unique(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
    own = [np.searchsorted(distinct, s).astype(np.int32) for s in sets]
    sets.clear()
    present = np.zeros(len(distinct), dtype=bool)

    def alike(i: int, rows: np.ndarray) -> np.ndarray:
        near = (100 * np.minimum(sizes[rows], sizes[i]) >= percent * np.maximum(sizes[rows], sizes[i])) & (
            (marks[rows] == marks[i]).sum(axis=1) >= agreeing
        )
        present[own[i]] = True
        for k in np.flatnonzero(near):
            shared = np.count_nonzero(present[own[rows[k]]])
            near[k] = 100 * shared >= percent * (sizes[i] + sizes[rows[k]] - shared)
        present[own[i]] = False
        return near

    return spanning_links(len(own), alike)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``words``-word shingles share at least ``percent`` of their
    union. A shorter text counts as one shingle; a text that is null or without words has none and links with
    nothing. component_id is the smallest key reachable over links, and kept marks the row that has it. Keys are
    unique; of rows that repeat a key, each stays in the result.
    """
    signed = staged(signatures(docs, text, key, words), "signatures")
    same = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
    texts = staged(
        same.agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "signature", "marks"))), "distinct_texts"
    )
    clusters = components(candidate_links(texts, agreeing_coordinates(percent)))
    members = texts.join(clusters, texts.doc_id == clusters.node).select("doc_id", "n_shingles", "marks", F.col("component").alias("cluster"))
    joined = components(proven_links(docs, members, text, key, words, percent))
    named = texts.join(joined, texts.doc_id == joined.node, "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )

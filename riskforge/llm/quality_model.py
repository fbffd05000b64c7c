"""A learned quality score: word vectors by random indexing, pooled per document, and a small neural network.

Every word has a fixed sparse random index vector, read off its hash, and its word vector is the sum of the index
vectors of its neighbours over the whole corpus. A word that makes up at least ``LEAST_SHARE`` of all words has a
vector of its own. No corpus holds more than ``1 / LEAST_SHARE`` such words, so their table has a bound at any size.
A rarer word takes the index vectors of its neighbours where it stands, which needs no table. A document is the mean
and spread of its words' vectors. A two-layer network turns that into a score, and a temperature fitted on rows that
the network did not train on makes the score a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.staging import staged, with_fields
from riskforge.llm.words import Words, hashed_words

LEAST_SHARE = 2**-17
SIZE = 32
NEIGHBOURS = 2
TRAINING_ROWS = 20_000
_BLOCKS = 32
_COUNTED_WORDS = 1_000_000
_POOLED_WORDS = 250_000


class WordVectors(NamedTuple):
    """The frequent words' hashes in rising order, their vectors at unit length, and their shares of all words."""

    hashes: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero entries of each word's index vector: their places and signs."""
    for shift in (0, 8):
        bits = (hashes >> np.uint64(shift)).astype(np.int64)
        yield bits % SIZE, 1.0 - 2.0 * (bits // SIZE % 2)


def _neighbours(words: Words, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distance: which of the words ``at`` have a neighbour there in the same text, and its hash."""
    text = np.searchsorted(words.first, at, side="right")
    low, high = words.first[text - 1], words.first[text]
    for away in (*range(-NEIGHBOURS, 0), *range(1, NEIGHBOURS + 1)):
        having = np.flatnonzero((at + away >= low) & (at + away < high))
        yield having, words.hashes[at[having] + away]


def _add_contexts(sums: np.ndarray, rows: np.ndarray, words: Words, at: np.ndarray) -> None:
    """Adds the index vectors around each of the words ``at`` to its row of ``sums``."""
    for having, hashes in _neighbours(words, at):
        for places, signs in _index_entries(hashes):
            np.add.at(sums.reshape(-1), rows[having] * SIZE + places, signs)


def _found(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each hash in ``known``, which is sorted, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return places, known[places] == hashes


def frequent_words(docs: DataFrame, text: str = "text", least_share: float = LEAST_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all words with at least ``least_share`` of the corpus, and their exact shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times, pa.int64())], ["word", "n"])

        for batch in batches:
            for words in hashed_words(batch.column(0)):
                waiting.append(words.hashes)
                if sum(map(len, waiting)) >= _COUNTED_WORDS:
                    yield counted()
        if waiting:
            yield counted()

    counts = staged(docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= least_share * total).collect()
    hashes = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([r.n for r in rows], float)[order] / max(total, 1)


def word_vectors(docs: DataFrame, text: str = "text", least_share: float = LEAST_SHARE) -> WordVectors:
    """The vectors of all frequent words, from every place where they stand.

    Each task sums its own texts, and those sums meet in one table of at most ``1 / least_share`` rows.
    """
    hashes, shares = frequent_words(docs, text, least_share)
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(known.value), SIZE))
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                places, found = _found(words.hashes, known.value)
                _add_contexts(total, places[found], words, np.flatnonzero(found))
        if total.any():
            parts = [p.astype("<f4").tobytes() for p in np.array_split(total, _BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(parts)], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, "<f4").astype(float)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.astype("<f8").tobytes() for s in sums.values()])], ["block", "sums"])

    fields = "block int, sums binary"
    rows = docs.select(text).mapInArrow(index, fields).repartition(_BLOCKS, "block").mapInArrow(add, fields).collect()
    sums = np.frombuffer(b"".join(r.sums for r in sorted(rows, key=lambda r: r.block)), "<f8").reshape(-1, SIZE)
    return WordVectors(hashes, _unit(sums if len(sums) else np.zeros((len(hashes), SIZE))), shares.astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, table: WordVectors) -> Iterator[np.ndarray]:
    """Per span of texts: the mean and the mean square of each text's word vectors; zeros without words."""
    for words in hashed_words(column):
        counts = np.diff(words.first)
        out = np.zeros((len(counts), 2 * SIZE + 1), np.float32)
        for low in range(0, len(words.hashes), _POOLED_WORDS):
            high = min(low + _POOLED_WORDS, len(words.hashes))
            places, found = _found(words.hashes[low:high], table.hashes)
            own = np.zeros((high - low, 2 * SIZE + 1), np.float32)
            own[found, :SIZE] = table.vectors[places[found]]
            own[found, -1] = np.log1p(1e4 * table.shares[places[found]])
            rare = np.flatnonzero(~found)
            around = np.zeros((len(rare), SIZE))
            _add_contexts(around, np.arange(len(rare)), words, low + rare)
            own[rare, :SIZE] = _unit(around)
            own[:, SIZE:-1] = own[:, :SIZE] ** 2
            edges = np.clip(words.first, low, high) - low
            held = edges[1:] > edges[:-1]
            out[held] += np.add.reduceat(own, edges[:-1][held], axis=0)
        yield out / np.maximum(counts, 1)[:, None].astype(np.float32)


class QualityNetwork:
    """Two layers and a temperature; inputs are scaled to unit spread."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 1500, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        x, y = (features - self.mean) / self.spread, labels.astype(float)
        order = rng.permutation(len(x))
        held, fit = order[: len(x) // 5], order[len(x) // 5 :]
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.choice(fit, min(256, len(fit)))
            inner = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - y[rows]) / len(rows)
            back = error[:, None] * self.weights[2] * (1 - inner**2)
            grads = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for k, g in enumerate(grads):
                m, s = moments[k] = 0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g
                self.weights[k] = self.weights[k] - 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        if len(held):
            logits = self.logits(features[held])
            choices = np.geomspace(0.25, 8, 61)
            self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean()))

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.mean) / self.spread @ self.weights[0] + self.weights[1])
        return inner @ self.weights[2] + self.weights[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Adds ``score``, the probability that a text's label is 1, and ``predicted`` to every document.

    ``labels`` (key, label) names the rows to learn from; at most ``max_rows`` of them are used, picked by hash. Only
    the text is an input of the score. Null and empty texts are scored as texts without words. With no label to learn
    from, every score is 0.5; with labels of one kind only, it is that label.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs, text))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for part in pooled(batch.column(0), vectors.value) for r in part]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("_label"))
    chosen = staged(chosen.orderBy(F.xxhash64(key), "_label").limit(max_rows), "training_labels")
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_label").mapInArrow(features, "features binary, label int").collect()
    known = np.array([r.label for r in rows])
    constant = 0.5 if not len(known) else float(known[0]) if known.min() == known.max() else None
    inputs = np.array([np.frombuffer(r.features, np.float32) for r in rows])
    order = np.lexsort((*inputs.T[:3], known)) if len(known) else known
    network = spark.sparkContext.broadcast(QualityNetwork(inputs[order], known[order]) if constant is None else None)

    kept = docs.drop("score", "predicted")
    place = kept.columns.index(text)
    schema = with_fields(kept, "score double, predicted int")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.empty(0)]
            for part in pooled(batch.column(place), vectors.value):
                parts.append(network.value.probabilities(part) if constant is None else np.full(len(part), constant))
            scores = np.concatenate(parts)
            added = [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32), pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.fieldNames())

    return kept.mapInArrow(score, schema)

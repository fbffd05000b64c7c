"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text; a document's language is the one with the highest probability averaged
over all its bytes. It is trained here with numpy by backpropagation through time, on short windows cut from
labelled documents. Scoring reads whole texts, cut into segments that run through the network side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.staging import with_fields
from riskforge.llm.words import spans, text_bytes

UNDETERMINED = "und"
SEGMENT = 64
SCORED_BYTES = 64_000
SPARE = 1.2
_LETTER = r"\p{L}"
_PAD = 32


class ByteTagger:
    """Bidirectional GRU that gives every byte a probability per label.

    Both directions share this layout: ``table`` holds the input weights of each byte value for the reset, update
    and candidate gates, ``state`` the recurrent weights, ``out`` the weights from states to labels.
    """

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {"bias": np.zeros(len(labels), np.float32)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_table"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_out"] = rng.normal(0, 0.3, (hidden, len(labels))).astype(np.float32)

    def _run(self, side: str, segments: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Label scores of one direction at every position; ``keep`` collects what the gradient needs."""
        table, state, out = (self.weights[f"{side}_{k}"] for k in ("table", "state", "out"))
        n, size = self.hidden, segments.shape[1]
        h = np.zeros((len(segments), n), np.float32)
        scores = np.empty((size, len(segments), len(self.labels)), np.float32)
        for t in range(size) if side == "forward" else reversed(range(size)):
            given, recurrent = table[segments[:, t]], h @ state
            gates = np.tanh(0.5 * (given[:, : 2 * n] + recurrent[:, : 2 * n])) * 0.5 + 0.5
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(given[:, 2 * n :] + reset * recurrent[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, reset, update, candidate, recurrent[:, 2 * n :]))
            h = candidate + update * (h - candidate)
            scores[t] = h @ out
        return scores

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Probability of each label at each position: (position, segment, label)."""
        scores = self._run("forward", segments) + self._run("backward", segments) + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradient(self, segments: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
        kept: dict[str, list] = {"forward": [], "backward": []}
        scores = sum(self._run(side, segments, kept[side]) for side in kept) + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        rows = np.arange(len(segments))
        loss = -float(np.log(error[:, rows, labels] + 1e-9).mean())
        error[:, rows, labels] -= 1
        error /= error.shape[0] * error.shape[1]
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["bias"] = error.sum(axis=(0, 1))
        n = self.hidden
        for side, steps in kept.items():
            table, state, out = (grads[f"{side}_{k}"] for k in ("table", "state", "out"))
            recurrent_weights, out_weights = self.weights[f"{side}_state"], self.weights[f"{side}_out"]
            later = np.zeros((len(segments), n), np.float32)
            inputs = np.empty((len(segments), len(steps), 3 * n), np.float32)
            for t, before, reset, update, candidate, recurrent in reversed(steps):
                after = candidate + update * (before - candidate)
                out += after.T @ error[t]
                later = later + error[t] @ out_weights.T
                d_candidate = later * (1 - update) * (1 - candidate**2)
                d_update = later * (before - candidate) * update * (1 - update)
                d_reset = d_candidate * recurrent * reset * (1 - reset)
                inputs[:, t] = np.hstack([d_reset, d_update, d_candidate])
                inner = np.hstack([d_reset, d_update, d_candidate * reset])
                state += before.T @ inner
                later = later * update + inner @ recurrent_weights.T
            cells = segments[:, :, None].astype(np.int64) * (3 * n) + np.arange(3 * n)
            table += np.bincount(cells.ravel(), inputs.ravel(), minlength=table.size).reshape(table.shape).astype(np.float32)
        return loss, grads

    def fit(self, segments: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on random batches, with a learning rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(segments), batch)
            _, grads = self.gradient(segments[rows], labels[rows])
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                self.weights[k] = (self.weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)


def training_windows(labelled: DataFrame, text: str, label: str, per_label: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """One window of text from each of about ``per_label`` different texts of every label, and never more.

    Texts and window positions are picked by hashes of the text, so a rerun trains the same model. One pass counts
    each label's different texts and a second takes the share that is needed, whatever the number of labels. Only
    the windows reach the driver: a bounded number of bytes for each label.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(_LETTER))
    windows = usable.select(
        F.col(label).alias("label"),
        F.xxhash64(text).alias("pick"),
        F.substring(text, F.lit(1) + F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - SEGMENT)).cast("int"), F.lit(SEGMENT)).alias("piece"),
    )
    counts = {r.label: r.n for r in windows.groupBy("label").agg(F.approx_count_distinct("pick", 0.02).alias("n")).collect()}
    labels = sorted(counts)
    if not labels:
        return labels, np.empty((0, SEGMENT), np.uint8), np.empty(0, np.int64)
    shares = labelled.sparkSession.createDataFrame([(k, SPARE * per_label / counts[k]) for k in labels], "label string, share double")
    drawn = windows.join(F.broadcast(shares), "label").where(F.col("pick") / 2.0**64 + 0.5 <= F.col("share")).select("label", "pick", "piece").distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("pick", "piece"))
    rows = sorted(drawn.withColumn("place", place).where(F.col("place") <= per_label).collect())
    pieces = b"".join(r.piece.encode()[:SEGMENT].ljust(SEGMENT) for r in rows)
    return labels, np.frombuffer(pieces, np.uint8).reshape(-1, SEGMENT), np.array([labels.index(r.label) for r in rows], dtype=np.int64)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", per_label: int = 2000, steps: int = 300) -> ByteTagger | None:
    """Fits the network on windows of ``labelled``; None if no row has both a label and a letter."""
    labels, segments, owners = training_windows(labelled, text, label, per_label)
    if not labels:
        return None
    tagger = ByteTagger(labels)
    if len(labels) > 1:
        tagger.fit(segments, owners, steps)
    return tagger


def document_probabilities(tagger: ByteTagger, column: pa.Array) -> Iterator[np.ndarray]:
    """Per span of rows: each document's label probabilities, averaged over all its bytes."""
    data, offsets = text_bytes(column)
    for low, high in spans(offsets, SCORED_BYTES):
        sizes = np.diff(offsets[low : high + 1])
        counts = -(-sizes // SEGMENT)
        first = np.concatenate([[0], np.cumsum(counts)])
        total = np.zeros((high - low, len(tagger.labels)))
        part = data[offsets[low] : offsets[high]]
        begins = np.repeat(offsets[low:high] - offsets[low], counts) + SEGMENT * (np.arange(first[-1]) - np.repeat(first[:-1], counts))
        left = np.minimum(SEGMENT, np.repeat(offsets[low + 1 : high + 1] - offsets[low], counts) - begins)
        owner = np.repeat(np.arange(high - low), counts)
        for at in range(0, len(begins), SCORED_BYTES // SEGMENT):
            rows = slice(at, at + SCORED_BYTES // SEGMENT)
            position = begins[rows, None] + np.arange(SEGMENT)
            inside = np.arange(SEGMENT) < left[rows, None]
            segments = np.where(inside, part[np.minimum(position, len(part) - 1)], _PAD).astype(np.uint8)
            pooled = np.einsum("tsl,st->sl", tagger.probabilities(segments), inside.astype(np.float32))
            for k in range(len(tagger.labels)):
                total[:, k] += np.bincount(owner[rows], pooled[:, k], minlength=high - low)
        yield total / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, tagger: ByteTagger | None, text: str = "text", prediction: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Adds the predicted language of every whole text and its probability, replacing columns of those names.

    Texts that are null or hold no letter get ``und`` with score 0; so does every text when there was nothing to
    train on.
    """
    kept = docs.drop(prediction, score)
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tagger)
    schema = with_fields(kept, f"{prediction} string, {score} double")

    def label(batches):
        for batch in batches:
            column, known = batch.column(batch.schema.get_field_index(text)), batch.column(batch.num_columns - 1).to_pylist()
            names, scores = [], []
            if model.value is not None:
                for probabilities in document_probabilities(model.value, column):
                    names += [model.value.labels[k] for k in probabilities.argmax(axis=1)]
                    scores += probabilities.max(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([names[i] if ok else UNDETERMINED for i, ok in enumerate(known)], pa.string()),
                    pa.array([min(1.0, scores[i]) if ok else 0.0 for i, ok in enumerate(known)], pa.float64()),
                ],
                schema.fieldNames(),
            )

    letters = F.coalesce(F.col(text).rlike(_LETTER), F.lit(False)) & F.lit(tagger is not None)
    return kept.select("*", letters).mapInArrow(label, schema)

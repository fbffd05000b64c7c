"""Packing token sequences of many lengths into fixed windows with little padding.

Documents fill whole windows first. What is left of each is a piece shorter than a window. Pieces are packed in
lots of bounded size inside each task: non-negative least squares finds how often to use each short combination of
lengths that fills a window, so that the combinations together use up the lot's length histogram. The counts are
rounded down, and the pieces left over are laid end to end and cut at window borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskforge.llm.tokens import encoder

WINDOW = 2048
STEP = 16
LOT_PIECES = 6000
SENT_PIECES = 1000

PACKED_FIELDS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=4)
def combinations(units: int) -> np.ndarray:
    """Every way to fill ``units`` with one to three parts, as a (part size - 1, combination) count matrix."""
    parts = [(units,)]
    parts += [(a, units - a) for a in range(1, units // 2 + 1)]
    parts += [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    counts = np.zeros((units, len(parts)))
    for column, sizes in enumerate(parts):
        for size in sizes:
            counts[size - 1, column] += 1
    return counts


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """x >= 0 with the smallest |a x - b|, by an active set: columns enter by steepest descent."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if used.all() or slope.max() <= tolerance * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while used.any():
            columns = np.flatnonzero(used)
            # A column with a slope is independent of those in use, so this system has one solution.
            best = np.linalg.solve(a[:, columns].T @ a[:, columns], a[:, columns].T @ b)
            if best.min() > 0:
                x[:] = 0
                x[columns] = best
                break
            falling = best <= 0
            now = x[columns]
            step = min(1.0, np.min(now[falling] / np.maximum(now[falling] - best[falling], 1e-12)))
            x[columns] = now + step * (best - now)
            drop = falling & (x[columns] <= 1e-9)
            drop = drop if drop.any() else falling
            x[columns[drop]] = 0
            used[columns[drop]] = False
    return x


class Slot(NamedTuple):
    """Part of a piece: ``length`` ids from ``start``, placed at ``offset`` of window ``window``."""

    piece: int
    start: int
    length: int
    window: int
    offset: int


def pack_pieces(lengths: np.ndarray, window: int = WINDOW, step: int = STEP) -> list[Slot]:
    """Places pieces of 1 to ``window - 1`` ids so that every id lies in exactly one slot."""
    slots: list[Slot] = []
    units = -(-lengths // step)
    by_size: list[list[int]] = [[] for _ in range(-(-window // step))]
    for piece in np.argsort(lengths, kind="stable"):
        by_size[units[piece] - 1].append(int(piece))
    ways = combinations(len(by_size))
    repeats = np.floor(non_negative_least_squares(ways, np.array([len(x) for x in by_size], float)) + 1e-6).astype(int)
    windows = 0
    for way in np.argsort(-repeats, kind="stable"):
        sizes = np.repeat(np.arange(len(by_size)), ways[:, way].astype(int))
        for _ in range(repeats[way]):
            if any(len(by_size[k]) < ways[k, way] for k in sizes):
                break
            offset = 0
            for k in sizes:
                piece = by_size[k].pop()
                slots.append(Slot(piece, 0, int(lengths[piece]), windows, offset))
                offset += int(lengths[piece])
            windows += 1
    offset = 0
    for piece in (p for group in reversed(by_size) for p in group):
        start = 0
        while start < lengths[piece]:
            length = min(int(lengths[piece]) - start, window - offset)
            slots.append(Slot(piece, start, length, windows, offset))
            start, offset = start + length, offset + length
            if offset == window:
                windows, offset = windows + 1, 0
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Tokenizes whole texts, ends each with ``end_id`` and packs them into sequences of ``window`` ids.

    Returns a row per piece: where it starts in its document, its ids (unsigned little-endian 32-bit), the
    document's token count, and its sequence and offset there. A null or empty text is its end id alone. Repeated
    rows are packed as often as they occur. Sequences never span tasks, so nothing is shuffled and a lost task is
    simply run again; only each task's last sequence may be far from full.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in (f.split() for f in PACKED_FIELDS.split(", "))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        rest: list[tuple] = []

        def place_rest() -> None:
            nonlocal sequence
            slots = pack_pieces(np.array([len(ids) // 4 for _, _, ids, _ in rest]), window) if rest else []
            for piece, start, length, at, offset in slots:
                doc, begin, ids, total = rest[piece]
                rows.append((doc, begin + start, length, ids[4 * start : 4 * (start + length)], total, sequence + at, offset))
            sequence += 1 + max((s.window for s in slots), default=-1)
            rest.clear()

        def packed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[-SENT_PIECES:]), schema)], schema=schema)
            del rows[-SENT_PIECES:]
            return out

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode((body.as_py() or "").encode()) + end
                total = len(ids) // 4
                full = total - total % window
                for start in range(0, full, window):
                    rows.append((doc, start, window, ids[4 * start : 4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if total > full:
                    rest.append((doc, full, ids[4 * full :], total))
                if len(rest) >= LOT_PIECES:
                    place_rest()
                while len(rows) >= SENT_PIECES:
                    yield packed()
        place_rest()
        while rows:
            yield packed()

    return docs.select(key, text).mapInArrow(pack, PACKED_FIELDS)

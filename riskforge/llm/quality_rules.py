"""Rule-based text quality: word counts, repetition, and how well a text compresses.

Repetitive text compresses far better than prose, and random or encoded text hardly at all. Each whole document,
and each fixed chunk of it, must have a compression ratio inside the band for its length: short texts compress
less, so their bands lie lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskforge.llm.staging import with_fields
from riskforge.llm.words import hashed_words, mixed, shingles

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
_BLANK = " \t\n\r\x0b\x0c"


class Band(NamedTuple):
    """Texts below ``bytes`` UTF-8 bytes need a ratio of plain to compressed size from ``low`` to ``high``."""

    bytes: float
    low: float
    high: float


# The lower ends lie below prose and above base64, which stays under them from some 250 bytes on. The upper ends lie 4 to
# 7 % above the highest ratio of good running prose: measured 1.74 below 400 bytes, 1.87 below 700, 1.97 below 1000, 2.15
# below 2000, 2.28 below 5000, 2.36 below 10,000 and 2.48 below 50,000. Longer prose gains little more.
BANDS = (
    Band(150, 0.0, 1.7),
    Band(200, 1.0, 1.85),
    Band(250, 1.08, 1.85),
    Band(300, 1.13, 1.85),
    Band(400, 1.17, 1.85),
    Band(500, 1.23, 1.95),
    Band(700, 1.3, 1.97),
    Band(1000, 1.38, 2.07),
    Band(2000, 1.42, 2.25),
    Band(5000, 1.6, 2.38),
    Band(10_000, 1.75, 2.45),
    Band(50_000, 1.9, 2.57),
    Band(float("inf"), 2.2, 3.0),
)
CHUNK = 4096
FAILED_CHUNKS = 0.25

FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, ratio double, failed_chunks double, base_failed boolean, kept boolean"


def in_band(size: int, packed: int) -> bool:
    band = next(b for b in BANDS if size < b.bytes)
    return band.low <= size / packed <= band.high


def repeated_words(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Per text: its number of words, and how many lie in a five-word run that the text holds twice or more."""
    for words in hashed_words(column):
        counts = np.diff(words.first)
        runs, first = shingles(words, REPEAT_WORDS)
        owner = np.repeat(np.arange(len(counts)), np.diff(first))
        _, group, times = np.unique(mixed(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
        at = (np.arange(len(runs)) + (words.first[:-1] - first[:-1])[owner])[times[group] > 1]
        edge = np.bincount(at, minlength=len(words.hashes) + 1)[: len(words.hashes) + 1].astype(np.int64)
        edge[REPEAT_WORDS:] -= np.bincount(at + REPEAT_WORDS, minlength=len(edge))[REPEAT_WORDS : len(edge)]
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
        yield from zip(counts.tolist(), (covered[words.first[1:]] - covered[words.first[:-1]]).tolist())


def judge_quality(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to every document, replacing columns of those names.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated runs. kept:
    not base_failed, the whole text inside its compression band, and at most a quarter of its chunks outside
    theirs. A null text counts as empty: it has no words and fails.
    """
    kept = docs.drop(*(f.split()[0] for f in FIELDS.split(", ")))
    schema = with_fields(kept, FIELDS)
    place = kept.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for value, (n_words, n_repeat) in zip(batch.column(place), repeated_words(batch.column(place))):
                body = value.as_py() or ""
                data = body.encode()
                lines = [x for x in body.split("\n") if x.strip(_BLANK)]
                packed = len(packer.compress(data))
                chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
                outside = [not in_band(len(c), len(packer.compress(c))) for c in chunks] if len(chunks) > 1 else []
                failed = sum(outside) / max(1, len(outside))
                base = n_words < min_words or 100 * n_repeat > max_repeat_percent * n_words
                rows.append(
                    (
                        n_words,
                        len(body) - sum(map(body.count, _BLANK)),
                        sum(map(body.count, SYMBOLS)),
                        len(lines) - len(set(lines)),
                        n_repeat,
                        len(data) / packed,
                        failed,
                        base,
                        not base and in_band(len(data), packed) and failed <= FAILED_CHUNKS,
                    )
                )
            added = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in 5 * [pa.int64()] + 2 * [pa.float64()] + 2 * [pa.bool_()]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.fieldNames())

    return kept.mapInArrow(judge, schema)

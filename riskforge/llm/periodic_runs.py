"""Runs of words that repeat with a fixed period, such as a phrase or a list that is pasted over and over.

Each word is set against its latest earlier occurrence in the same context. The distance between the two is a diagonal
on which the text matches itself; a word on the same diagonal as the word before it makes that match one longer. A
diagonal that ends after matching long enough is a run.

The context is what keeps this sparse: frequent words have many earlier occurrences, but few with the same words after
them. Any run of a period up to 16 holds 16 words in a row that match at that distance, and for longer periods
a context as long as the period does the same job. So contexts of 16, 32, 64 ... words find all runs, each at the length
that fits its period, and only texts that repeat a context of one length are looked at with the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskforge.llm.staging import with_fields
from riskforge.llm.words import Words, hashed_words, mixed, text_bytes

CONTEXT = 16
REPEATS = 3
SHORTEST = 24
FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

_FACTOR = np.uint64(0xA24BAED4963EE407)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    """``length`` words from word number ``start`` on, each equal to the one ``period`` words later."""

    start: int
    length: int
    period: int


def _latest_earlier(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per context, the index of the latest earlier one that is equal, or -1; and whether it occurs twice or more."""
    order = np.argsort(context, kind="stable")
    same = context[order[1:]] == context[order[:-1]]
    earlier, repeated = np.full(len(context), -1), np.zeros(len(context), dtype=bool)
    earlier[order[1:][same]] = order[:-1][same]
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return earlier, repeated


def runs_of(words: Words) -> list[list[Run]]:
    """All runs of every text, by start and then period."""
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.first[1:][owner] - np.arange(len(owner))
    context = mixed(words.hashes + owner.astype(np.uint64) * _FACTOR)
    found: list[list[Run]] = [[] for _ in counts]
    at, size = np.arange(len(context)), 1
    while len(at):
        if size >= CONTEXT:
            earlier, repeated = _latest_earlier(context[at])
            lag = np.where(earlier >= 0, at - at[earlier], 0)
            fits = (lag > (size // 2 if size > CONTEXT else 0)) & (lag <= size)
            place, lag = at[fits], lag[fits]
            ends = np.flatnonzero((np.diff(place, append=-1) != 1) | (np.diff(lag, append=0) != 0))
            begins = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
            lengths = ends - begins + size + lag[ends]
            for k in np.flatnonzero(lengths >= np.maximum(SHORTEST, REPEATS * lag[ends])):
                text, period = owner[place[begins[k]]], int(lag[ends[k]])
                found[text].append(Run(int(place[begins[k]] - words.first[text]) - period, int(lengths[k]), period))
            at = at[repeated]
        alive = np.zeros(len(context), dtype=bool)
        alive[at] = True
        at = at[left[at] >= 2 * size]
        at = at[alive[at + size]]
        joined = mixed(context[at] * _FACTOR + context[at + size])
        context = context.copy()
        context[at], size = joined, 2 * size
    return [sorted(runs) for runs in found]


def _collapsed(body: bytes, runs: list[Run]) -> bytes:
    """The words outside runs and the first period of each run, with single spaces between them."""
    words = body.split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for run in runs:
            kept[run.start + run.period : run.start + run.length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to every document, replacing columns of those names.

    A run is a longest possible stretch whose words equal those ``period`` words on, for its smallest such period; it
    has 24 words and three periods at least. Runs may overlap. ``collapsed`` is the text with each run cut to its first
    period and words joined by single spaces. Words are separated by ASCII white space and compared as they are
    written. A text that is null, empty or blank has no runs and an empty ``collapsed``. Texts are read whole.
    """
    kept = docs.drop("runs", "collapsed")
    schema = with_fields(kept, FIELDS)
    place = kept.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(place))
            for words in hashed_words(batch.column(place)):
                runs = runs_of(words)
                bodies = [_collapsed(data[offsets[i] : offsets[i + 1]].tobytes(), own) for i, own in zip(words.rows, runs)]
                added = [pa.array([[r._asdict() for r in own] for own in runs], _RUNS), pa.array(bodies, pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.slice(words.rows.start, len(words.rows)).columns, *added], schema.fieldNames())

    return kept.mapInArrow(find, schema)

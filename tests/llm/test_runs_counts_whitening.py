"""Periodic runs, token counts and whitening against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskforge.llm import queries, token_counts, whitening
from riskforge.llm.periodic_runs import find_periodic_runs
from riskforge.llm.tokens import tokenizer_file
from tests.llm.conftest import split_words


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """Tries every period at every place."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            smaller = any(all(words[k] == words[k - d] for k in range(start + d, end)) for d in range(1, q))
            if end > i and length >= max(24, 3 * q) and not smaller:
                found.append((start, length, q))
            i = max(end, i + 1)
    return sorted(found)


def repetitive(seed: int) -> str:
    rng, words = random.Random(seed), []
    while len(words) < 150:
        part = [rng.choice("ab" if seed % 2 else "abcdé") for _ in range(rng.choice([1, 2, 3, 8, 15, 16, 17, 31, 33, 40]))]
        words += (part * 6)[: rng.randint(1, 6 * len(part))]
    return "".join(w + rng.choice([" ", "\n", " \t"]) for w in words)


def test_periodic_runs_match_brute_force(spark, docs, no_docs, texts):
    rows = texts | {1000 + k: repetitive(k) for k in range(60)} | {2000: "x " * 24, 2001: "x " * 23, 2002: "a b " * 12, 2003: "  " * 30}
    del rows[14]  # too long to try every period of
    table = spark.createDataFrame([(k, t, "clash") for k, t in rows.items()], "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in find_periodic_runs(table).collect()}
    summary = {r.doc_id: r for r in queries.periodic_run_summary(table).collect()}
    assert sum(bool(r.runs) for r in got.values()) > 40
    for k, text in rows.items():
        words = split_words(text)
        runs = every_run(words)
        cut = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in cut)
        assert ([tuple(r) for r in got[k].runs], got[k].collapsed) == (runs, collapsed)
        best = max(runs, key=lambda r: (r[1] * math.lcm(*range(1, 60)) // r[2], -r[0], -r[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed)]
        assert tuple(summary[k]) == (k, len(runs), *best, milli, *digests)
    assert find_periodic_runs(docs).where("doc_id = 14 and size(runs) = 0").count() == 1
    assert find_periodic_runs(no_docs).count() == 0


def test_a_long_text_of_one_word_is_one_run(spark):
    table = spark.createDataFrame([(1, "word " * 400_000)], "doc_id bigint, text string")
    row = find_periodic_runs(table).first()
    assert [tuple(r) for r in row.runs] == [(0, 400_000, 1)] and row.collapsed == "word"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_those_of_the_library(spark, docs, no_docs, texts, tmp_path, name):
    path, cache = tokenizer_file(name), str(tmp_path / "cache")
    marked = {500: "end<|endoftext|>here", 501: "<|ENDOFTEXT|> <|startoftext|>", 502: "</s> <s>", None: "no key"}
    table = docs.select("doc_id", "text", F.lit(1).alias("n_tokens")).unionByName(
        spark.createDataFrame([(k, t, 1) for k, t in marked.items()], "doc_id bigint, text string, n_tokens int")
    )
    if name.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        count = lambda text: len(pieces.encode(text))
    else:
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    want = {k: (len((t or "").encode()), count(t or "")) for k, t in (texts | marked).items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, path, cache).collect()} == want
    assert token_counts.count_tokens(no_docs, path, cache).count() == 0


def test_only_new_texts_are_encoded(spark, tmp_path):
    path, cache = tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "cache")
    first = spark.createDataFrame([(k, f"text {k % 5}") for k in range(50)], "doc_id bigint, text string")
    token_counts.count_tokens(first, path, cache).collect()
    assert spark.read.parquet(cache).count() == 5
    # Counts that no tokenizer gives show which texts are taken from the cache.
    digest = hashlib.sha256(b"known").digest()
    own = token_counts.tokenizer_digest(path)
    known = spark.createDataFrame([(digest, 77, own), (digest, 77, own), (digest, 88, "another version")], token_counts.CACHED)
    known.write.mode("append").partitionBy("tokenizer").parquet(cache)
    second = spark.createDataFrame([(1, "known"), (2, "text 1"), (3, "new"), (3, "new")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(second, path, cache).collect())
    assert got == [(1, 77), (2, 2), (3, 1), (3, 1)]
    assert spark.read.parquet(cache).count() == 5 + 3 + 1


def test_whitening_matches_exact_integers(spark):
    rng = np.random.default_rng(4)
    vectors = {k: [float(c) for c in rng.normal(size=6) * [3, 1, 1, 0.5, 0.2, 0.1]] for k in range(90)}
    vectors |= {k: vectors[1] for k in range(90, 200)} | {200: [400.0, -7_000.0, 0.0, 0.0, 0.0, 0.0], 201: [1.0]}
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [float("inf")] * 6, 1), (303, [float("nan")] * 6, 1), (None, vectors[1], 1)]
    table = spark.createDataFrame([(k, v, 1) for k, v in vectors.items()] + odd, "vec_id bigint, embedding array<double>, n int").repartition(4)
    got = whitening.whiten(table, components=4).collect()
    whole = {k: tuple(math.floor(64 * c) + 1_000_000 for c in v + [0.0] * (6 - len(v))) for k, v in vectors.items()} | {None: None}
    whole[None] = whole[1]
    fit = sorted(set(whole.values()))
    n, sums = len(fit), [sum(x[i] for x in fit) for i in range(6)]
    centred = np.array([[x[i] - sums[i] / n for i in range(6)] for x in fit])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(whole) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-6
    flips = {}
    for r in got:
        x = whole[r.vec_id]
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-6)
        want = (np.array(x) - np.array(sums) / n) @ directions[:, -r.component] / variances[-r.component] ** 0.5
        flip = flips.setdefault(r.component, np.sign(want * r.whitened)) if abs(want) > 0.01 else flips.get(r.component, 1)
        assert abs(want) < 0.01 or r.whitened * flip == pytest.approx(want, rel=1e-5, abs=1e-6)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)}
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 5.0]) for k in range(9)] + [(9, [1e300, -1e300, 0.0])], "vec_id bigint, embedding array<double>")
    got = whitening.whiten(line).collect()
    assert len(got) == 30 and all(r.deviation is None for r in got)
    assert whitening.whiten(same.where("false")).count() == 0

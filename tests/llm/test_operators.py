"""Each operator on small made-up rows, odd ones included, against a brute-force version or an exact round trip."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskforge.llm import language, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules, token_files, topk, url_filter
from riskforge.llm.tokens import TextEncoder, tokenizer_file
from riskforge.llm.url_filter import Rule, judge_urls
from riskforge.llm.words import hashed_words
from tests.llm.conftest import prose, split_words

def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(size=4)] for i in range(60)}
    vectors |= {i: vectors[1] for i in range(20, 40)}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(90, None, 1), (100, [1.0, None, 0.0, 0.0], 1), (110, [1.0, float("nan"), 0.0, 0.0], 1), (120, [2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int").repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 10 == 0, k=5).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in (vectors | {120: [2.0, 0.0, 0.0, 0.0]}).items()}
    for q in [*range(0, 60, 10), 120]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got.pop((q, k + 1)) for k in range(5)] == [(i, -s) for s, i in best]
    assert not got
    twice = table.where("vec_id < 30").unionByName(table.where("vec_id in (10, 11)"))
    pairs = Counter((r.query_id, r.vec_id) for r in topk.top_k(twice, F.col("vec_id") == 10, k=40).collect())
    assert pairs == Counter({(10, i): 2 if i == 11 else 1 for i in range(30) if i != 10})
    few = table.where("vec_id < 3")
    assert topk.top_k(few, F.col("vec_id") == 0).count() == 2
    assert topk.top_k(table.where("false"), F.lit(True)).count() == 0


def test_top_k_is_exact_up_to_64_bits(spark):
    vectors = {0: [1.0, 0.0], 1: [600_000.0, 0.0], 2: [700_000.0, 0.0], 3: [700_000.0 + 1 / 256, 1.0], 4: [-3e13, 5.0], 5: [1e300, 0.0], 6: [2.0**54, 0.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    got = [(r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") == 0, k=9).collect()]
    top = 2**63 - 1
    assert got == [(5, top), (6, top), (3, 700_000 * 65536 + 256), (2, 700_000 * 65536), (1, 600_000 * 65536), (4, -30_000_000_000_000 * 65536)]
    large = np.array([[2.0**40 + 1, 3.0], [-(2.0**31), 7.0]])
    assert topk.inner_products(large[1:], large).tolist() == [[1 - 2**63, 2**62 + 49]]


def test_url_filter_removes_false_positives(spark, monkeypatch):
    """With one bit per URL the filter lets most pages pass, so the exact join has to sort them out."""
    monkeypatch.setattr(url_filter, "BITS_SET", 1)
    monkeypatch.setattr(url_filter, "BITS_PER_URL", 1)
    urls = [f"https://{'www.' * (k % 2)}shop{k % 50}.com/item{'/' * (k % 3)}?id={k}" for k in range(4000)] + ["http://x.com/" + "long/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = pages.where("page_id % 4 = 0").select(F.regexp_replace("url", "^https", "http").alias("url"))
    blocked = {r.page_id for r in judge_urls(pages, listed, []).where("verdict = 'block'").collect()}
    assert blocked == {k for k in range(4001) if k % 4 == 0}
    tied = [Rule("allow", "a.com", "/b"), Rule("block", "com", "/b/cc")]
    assert judge_urls(spark.createDataFrame([(1, "http://a.com/b/cc")], "page_id bigint, url string"), listed, tied).first().rule == "com/b/cc"


def test_url_verdicts(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/")]
    cases = {
        1: ("https://WWW.Shop.com/Buy/#y", ("www.shop.com", "/Buy/", None, "block")),
        2: ("http://shop.com/Buyer", ("shop.com", "/Buyer", None, "allow")),
        3: ("http://a.example.org/es/1", ("a.example.org", "/es/1", "example.org/es/", "block")),
        4: ("http://badexample.org/es/1", ("badexample.org", "/es/1", "org/", "allow")),
        5: ("http://x.org?q=/es/", ("x.org", "", None, "allow")),
        6: (None, ("", "", None, "allow")),
        7: ("shop.com/Buy", ("", "", None, "allow")),
        8: ("http://shop.com/Buy#a://b", ("shop.com", "/Buy", None, "block")),
        9: ("", ("", "", None, "allow")),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, (u, _) in cases.items()], "page_id bigint, url string, host string")
    listed = spark.createDataFrame([("http://shop.com/Buy",), ("http://shop.com/Buy",), (None,)], "url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, rules).collect()}
    assert got == {k: want for k, (_, want) in cases.items()}
    assert judge_urls(pages, listed.where("false"), rules).where("verdict = 'block'").count() == 1
    assert judge_urls(pages.where("false"), listed, rules).count() == 0


def test_quality_counts_match_brute_force(docs, no_docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs.withColumn("text", F.when(F.col("doc_id") == 20, F.repeat(F.lit("spam "), 50)).otherwise(F.col("text")))).collect()}
    for i, text in (texts | {20: "spam " * 50}).items():
        words = split_words(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if split_words(x)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == counts
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert got[3].kept and not got[20].kept and not got[5].kept
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_compression_tells_prose_from_encoded_and_template_text(spark):
    """All texts are made up: a short story, random bytes as base64, and lines that differ in their numbers only."""
    story = (
        "The ferry left an hour late, because nobody could find the man who kept the keys. Anna sat on the upper deck with her brother's old "
        "coat around her knees and counted gulls. Behind the harbour wall the town grew smaller, first the church, then the cannery with its "
        "two crooked chimneys. A boy asked whether she had ever seen a whale. She said yes, once, from a lighthouse, although it might have "
        "been a rock. He thought about this for a while and offered her half an orange. By noon the wind had turned, the coffee was gone, and "
        "three passengers were quarrelling over a chessboard that lacked a bishop."
    )
    rng = np.random.default_rng(3)
    texts = {("prose", n): story[:n] for n in (120, 260, 450, 640)}
    for n in (300, 450, 900, 1900, 4500, 9000, 40_000):
        encoded = base64.b64encode(rng.bytes(n)).decode()
        texts["base64", n] = " ".join(encoded[k : k + 8] for k in range(0, n, 8))[:n]
        texts["template", n] = "\n".join(f"Item {k} is in stock {k + 5}" for k in range(n // 20))
    rows = spark.createDataFrame([(kind, n, text) for (kind, n), text in texts.items()], "kind string, n int, text string")
    got = quality_rules.judge_quality(rows).collect()
    assert {(r.kind, r.n): (r.base_failed, r.kept) for r in got} == {key: (False, key[0] == "prose") for key in texts}


def test_quality_model_separates_held_out_rows(spark):
    noisy = [(k, " ".join(f"{w}%%%" for w in prose(k).split()), 0) for k in range(0, 60)]
    clean = [(k, prose(k), 1) for k in range(60, 120)]
    rows = spark.createDataFrame(noisy + clean + [(200, None, None), (201, "", None)], "doc_id bigint, text string, quality int")
    scored = quality_model.score_quality(rows.drop("quality"), rows.where("doc_id % 3 <> 1"), max_rows=50)
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == 122 and all(0 <= r.score <= 1 for r in got.values())
    held = [r for r in noisy + clean if r[0] % 3 == 1]
    assert np.mean([got[k].predicted == label for k, _, label in held]) >= 0.95
    assert {r.score for r in quality_model.score_quality(rows.drop("quality"), rows.where("false")).collect()} == {0.5}


def test_word_vectors_match_brute_force(spark):
    """Frequent words get the index vectors around all their places, rarer ones those around each place."""
    texts = [prose(k, 50) for k in range(20)] + ["alpha0 once beta1 alpha0", "single", "", None, prose(50, 9_000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    spelled = [split_words(t) for t in texts]
    hashes = dict(zip([w for t in spelled for w in t], next(hashed_words(pa.array([" ".join(w for t in spelled for w in t)]))).hashes))
    times = Counter(w for t in spelled for w in t)

    def around(text, k):
        total = np.zeros(quality_model.SIZE)
        for w in text[max(0, k - 2) : k] + text[k + 1 : k + 3]:
            for places, signs in quality_model._index_entries(np.array([hashes[w]])):
                total[places] += signs
        return total

    def unit(vector):
        return vector / max(np.linalg.norm(vector), 1e-9)

    least = 0.008
    frequent = {w for w, n in times.items() if n >= least * sum(times.values())}
    assert 0 < len(frequent) < len(times)
    vectors = quality_model.word_vectors(table, least_share=least)
    assert vectors.hashes.tolist() == sorted(hashes[w] for w in frequent)
    sums = {w: sum(around(t, k) for t in spelled for k, x in enumerate(t) if x == w) for w in frequent}
    for w in frequent:
        at = vectors.hashes.tolist().index(hashes[w])
        assert vectors.vectors[at] == pytest.approx(unit(sums[w]), abs=1e-5)
        assert vectors.shares[at] == pytest.approx(times[w] / sum(times.values()))
    means = np.concatenate(list(quality_model.pooled(pa.array(texts, pa.string()), vectors)))[:, : quality_model.SIZE]
    for text, mean in zip(spelled, means):
        own = [unit(sums[w]) if w in frequent else unit(around(text, k)) for k, w in enumerate(text)]
        assert mean == pytest.approx(np.mean(own, axis=0) if own else np.zeros(quality_model.SIZE), abs=1e-4)
    assert len(quality_model.word_vectors(table.where("false")).hashes) == 0


def test_mix_repeats_small_sources_and_keeps_every_document(spark, docs, no_docs):
    rows = [(k, "w " * 10, "big" if k % 4 else "small") for k in range(4000)] + [(9000, None, "empty"), (9001, "w", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(table, mixing.word_count("text"), entropy_share=1.0, max_repeats=2.0, block_tokens=4000).where("source in ('big', 'small')").collect()
    assert {r.doc_id for r in mixed if r.mix_copy == 0} == set(range(4000))
    share = Counter(r.source for r in mixed)
    assert share["small"] <= 2000 and share["big"] <= 3000 * 2
    full = [b for b, n in Counter(r.mix_block for r in mixed).items() if n > 350]
    small = [sum(r.source == "small" for r in mixed if r.mix_block == b) for b in full]
    assert full and max(small) - min(small) <= 2
    stored = mixing.lay_out_blocks(mixing.mix_sources(table, mixing.word_count("text"))).withColumn("part", F.spark_partition_id()).collect()
    assert len(stored) == mixing.mix_sources(table, mixing.word_count("text")).count()
    for part in {r.part for r in stored}:
        blocks = [r.mix_block for r in stored if r.part == part]
        assert blocks == sorted(blocks)
    assert mixing.mix_sources(docs, mixing.word_count("text")).select("doc_id").distinct().count() == docs.count()
    assert mixing.mix_sources(no_docs, mixing.word_count("text")).count() == 0


def test_a_tiny_source_leaves_the_mix_as_it_is(spark):
    def share_of_largest(sizes):
        rows = [(1000 * i + k, f"s{i}", 100) for i, n in enumerate(sizes) for k in range(n)]
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, n bigint"), F.col("n")).collect()
        assert {r.doc_id for r in mixed} == {r[0] for r in rows} and max(r.mix_copy for r in mixed) <= 1
        return sum(r.source == "s0" for r in mixed) / len(mixed)

    sizes = [500] + 12 * [80]
    assert share_of_largest(sizes) == pytest.approx(0.24, abs=0.01)
    assert share_of_largest([*sizes, 1]) == pytest.approx(0.24, abs=0.01)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, no_docs, texts, words, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        own = [w.translate(lower) for w in split_words(text)]
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), component[i], i == component[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_groups_are_split_without_losing_links(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    monkeypatch.setattr(near_duplicates, "LISTED_TEXTS", 2)
    monkeypatch.setattr(near_duplicates, "LISTED_SHINGLES", 100)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()} == whole


def test_boilerplate_lines_go_but_content_stays(spark, no_docs):
    rows = [(k, f"Menu\n{prose(k, 5)}\n Menu ", "a") for k in range(20)] + [(k, f"{prose(k, 5)}\nMenu", "b") for k in range(20, 22)]
    rows += [(30, "Menu", "a"), (31, None, "a"), (32, "", None), (33, "Menu\nx", None)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(got[k] == prose(k, 5) for k in range(20)) and all(got[k].endswith("Menu") for k in (20, 21, 30))
    assert got[31] is None and got[32] == "" and got[33] == "Menu\nx"
    assert line_dedup.drop_boilerplate(no_docs).count() == 0


def test_boilerplate_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    common = ["Home", "About us", "All rights reserved here", "Call now", "This site is run by the town and its people"]
    rows = []
    for k in range(400):
        lines = [prose(k, 4)] + [line for i, line in enumerate(common) if rng.random() < [0.3, 0.02, 0.01, 0.005, 0.02][i]]
        rows.append((k % 390, "\n".join(rng.permutation(lines).tolist()), ["a", "b", None][k % 17 % 3], "clash"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, line string")
    want = Counter()
    for doc_id, text, site, _ in rows:
        pages = {t for _, t, s, _ in rows if s == site}
        held = Counter(line for page in pages for line in set(page.split("\n")))
        drop = {line for line, n in held.items() if n >= 5 and n * min(5, len(line.split())) ** 3 > 0.1 * len(pages)}
        left = [line for line in text.split("\n") if line not in drop]
        want[doc_id, "\n".join(left) if left else text, site, "clash"] += 1
    assert Counter(tuple(r) for r in line_dedup.drop_boilerplate(docs).collect()) == want
    assert sum(n for row, n in want.items()) == 400 and set(want) != {tuple(r) for r in rows}


def test_rare_licence_lines_go_from_a_large_site(spark):
    licence, rights = "This text may be copied under the terms of the public licence.", "All rights reserved."
    notes = {0: licence, 1: rights} | dict.fromkeys(range(2, 7), "Thanks.")
    rows = [(k, f"{prose(k, 12)}\n{notes.get(k % 100, prose(k, 3))}", "large") for k in range(1000)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got == {k: prose(k, 12) if k % 100 < 2 else text for k, text, _ in rows}


def test_packing_places_every_id_once(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder, pieces = TextEncoder(path), packing.pack_documents(docs.repartition(2), path).collect()
    ids, spaces = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length and 4 * p.start == len(ids.get(p.doc_id, b""))
        ids[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids)
        spaces.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in texts.items():
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[i], "<u4").tolist() == want
    for slots in spaces.values():
        ends = np.cumsum([n for _, n in sorted(slots)])
        assert [o for o, _ in sorted(slots)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2048, 5000)
    slots = packing.pack_pieces(lengths)
    assert sum(s.length for s in slots) == lengths.sum()
    assert lengths.sum() / (packing.WINDOW * (1 + max(s.window for s in slots))) > 0.98


def test_languages_of_held_out_texts(spark, no_docs):
    rows = [(k, prose(k), "en") for k in range(80)] + [(k, prose(k).replace("a", "ü").replace("e", "ß"), "de") for k in range(80, 160)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 %", "de"), (902, prose(5), None)], "doc_id bigint, text string, lang string")
    model = language.train(table.where("doc_id % 4 <> 2"), steps=60)
    got = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows if k % 4 == 2]) >= 0.95
    assert (got[900].lang_pred, got[901].lang_pred) == ("und", "und") and len(got) == 163
    assert language.train(no_docs) is None
    copies = table.unionByName(table.where("doc_id = 3").withColumn("doc_id", F.explode(F.sequence(F.lit(1000), F.lit(1500)))))
    labels, windows, owners = language.training_windows(copies, "text", "lang", 30)
    assert labels == ["de", "en"] and len(windows) == len(owners) and all(20 <= n <= 30 for n in np.bincount(owners))
    assert {r.lang_pred for r in language.identify(table, None).collect()} == {"und"}


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 %", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 2}


def test_gradient_matches_finite_differences():
    tagger = language.ByteTagger(["x", "y"], hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    segments, labels = np.frombuffer(b"abcaabcbca", np.uint8).reshape(2, 5), np.array([0, 1])
    _, grads = tagger.gradient(segments, labels)
    for name, at in [("forward_state", (1, 4)), ("backward_state", (0, 7)), ("forward_table", (97, 2)), ("backward_out", (2, 1))]:
        losses = []
        for step in (1e-2, -1e-2):
            tagger.weights[name][at] += step
            losses.append(tagger.gradient(segments, labels)[0])
            tagger.weights[name][at] -= step
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(float(grads[name][at]), rel=0.05, abs=1e-4)


def test_token_files_round_trip(docs, no_docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    encoder = TextEncoder(path)
    got = token_files.read_token_files(token_files.write_token_files(docs.repartition(3), path)).collect()
    start = 0
    for row, (i, text) in zip(sorted(got, key=lambda r: r.doc_id), texts.items(), strict=True):
        ids = np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path)).count() == 0

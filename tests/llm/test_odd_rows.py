"""Operators and the whole pipeline on odd input: clashing columns, repeated and missing keys, very long texts, empty tables."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskforge.llm import language, line_dedup, mixing, near_duplicates, packing, quality_model, token_files
from riskforge.llm.tokens import tokenizer_file
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def repeated(spark):
    """Made-up documents with repeated and missing keys and one long text."""
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(1)), (None, prose(3)), (None, None), (3, prose(4, 30_000)), (4, "ends <|endoftext|> here"), (5, "<|ENDOFTEXT|>")]
    return spark.createDataFrame([(k, t, "en", "s", 1, 0, 0, "x", 0.0) for k, t in rows], "doc_id bigint, text string, lang string, source string, mix_copy int, mix_block int, predicted int, lang_pred string, score double")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_a_plain_encode(repeated, name):
    path = tokenizer_file(name)
    library = Tokenizer.from_file(path)
    want = Counter()
    for row in repeated.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        want[row.doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    manifest = token_files.write_token_files(repeated, path)
    files = token_files.read_token_files(manifest)
    assert Counter((r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in files.collect()) == want
    assert files.rdd.getNumPartitions() == manifest.count()
    pieces = packing.pack_documents(repeated, path).collect()
    assert sum(p.length for p in pieces) == sum(n * times for (_, n, _), times in want.items())
    whole = Counter((p.doc_id, p.length, zlib.crc32(p.ids)) for p in pieces if p.length == p.doc_tokens)
    assert whole and not whole - want


def test_near_duplicates_keep_rows_of_repeated_keys(repeated):
    got = near_duplicates.near_duplicates(repeated).collect()
    assert len(got) == repeated.count() and {r.component_id for r in got if r.doc_id == 2} == {1}


def test_columns_with_clashing_names_are_replaced(repeated):
    mixed = mixing.mix_sources(repeated, mixing.word_count("text"))
    assert mixed.columns.count("mix_copy") == 1 and mixed.where("mix_copy = 0").count() == repeated.count()
    model = language.train(repeated)
    found = language.identify(repeated, model)
    assert found.columns.count("lang_pred") == 1 and {r.lang_pred for r in found.where("text is not null").collect()} == {"en"}
    assert language.identify(repeated.where("false"), model).count() == 0
    cleaned = line_dedup.drop_boilerplate(repeated)
    assert cleaned.columns == repeated.columns and cleaned.count() == repeated.count()


def test_only_unicode_letters_make_a_language(spark):
    rows = [(1, "½ ² 12"), (2, "ʰ"), (3, "漢"), (4, "_")]
    docs = spark.createDataFrame([(k, t, "en") for k, t in rows], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.ByteTagger(["en"])).collect()}
    assert got == {1: "und", 2: "en", 3: "en", 4: "und"}


def test_quality_scores_of_odd_rows(spark, repeated):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id bigint, quality int")
    scored = quality_model.score_quality(repeated, labels)
    assert scored.columns.count("score") == 1 and scored.count() == repeated.count()
    assert quality_model.score_quality(repeated.where("false"), labels).count() == 0


COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_keeps_one_document_per_group(spark, tmp_path):
    """Made-up corpus: clean documents with a copy each, and rows without any language."""
    texts = [(k, prose(k, 120), ["en", None][k % 5 == 0], f"s{k % 3}" if k % 7 else None) for k in range(60)]
    texts += [(100 + k, t, lang, s) for k, t, lang, s in texts]
    texts += [(300, None, "en", "s1"), (301, "", "en", None), (302, "12 %", None, "s1"), (303, prose(99, 20_000), "en", "s2")]
    rows = [(k, t, lang, s, None if t is None else len(t)) for k, t, lang, s in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == [f.split()[0] for f in COLUMNS.split(", ")]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == left[1] == {k for k, t, _, _ in texts if k not in (300, 301, 302)}
    assert left[2] == left[3] == {*range(60), 303}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == left[3]


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

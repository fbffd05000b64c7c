"""The operators applied to the tables of a data folder, with production settings.

Each query reads whole tables and returns an operator's result, with long outputs reduced to checksums.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import language, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules, token_counts, token_files, topk, whitening
from riskforge.llm.periodic_runs import find_periodic_runs
from riskforge.llm.tokens import tokenizer_file
from riskforge.llm.url_filter import Rule, judge_urls
from riskforge.sources.tables import read_table
from riskforge.sources.workspace import checkpoint_dir

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Hosts of gambling and pill shops.
UNWANTED_HOSTS = r"(?i)://[^/?#]*(casino|pills|bets)"
# Texts of more tokens than this don't fit a context window of the smallest model that is trained on them.
TOKEN_LIMIT = 1024


def _remainder(divisor: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products among all vectors, for every vector whose id is divisible by 50."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page by rules, and by a list of the URLs of all pages on unwanted hosts."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, pages.where(F.col("url").rlike(UNWANTED_HOSTS)).select("url"), URL_RULES)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules and compression bands keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality probability for every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(3) != 1)
    return quality_model.score_quality(docs, labels).select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a source mix: how often it occurs, and in which blocks."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.word_count("text")).select("doc_id", "source", "mix_copy", "mix_block")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each group that stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines: line counts before and after, and the text's checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    left = F.when(F.col("text").isNotNull(), F.size(F.split("text", "\n")))
    return line_dedup.drop_boilerplate(docs).select("doc_id", "source", "n_lines", left.alias("n_lines_left"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(_remainder(4) != 2).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as flat token files and read back: each document's place, length and checksum."""
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest principal components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has too many; counts of a data folder are kept for its next run."""
    cache = f"{checkpoint_dir(spark)}/riskforge/token_counts/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()}"
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document, the number of periodic runs, the one with most repetitions, and checksums of all and of the collapsed text.

    Of runs that repeat equally often, the first counts, and then the one with the shorter period.
    """
    found = find_periodic_runs(docs.select("doc_id", "text"))
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"), listed.alias("listed"), "collapsed").select(
        "doc_id",
        "n_runs",
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join("listed", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Token counts of documents, kept in a cache so that no text is encoded twice.

The cache is a Parquet table of counts by two digests: that of the text and that of the tokenizer. Only texts that it
lacks are encoded, each different text once, and their counts are appended. A new version of the tokenizer has another
digest, so it never meets the counts of an old one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm.staging import staged
from riskforge.llm.tokens import encoder

CACHED = "digest binary, n_tokens bigint, tokenizer string"
# A text is joined by broadcast if more than one in so many documents hold it; there are fewer such texts than this.
OFTEN = 1000


def _library(tokenizer: str) -> str:
    return "sentencepiece" if tokenizer.endswith(".model") else "tokenizers"


def tokenizer_digest(tokenizer: str) -> str:
    """Identifies the vocabulary in the file ``tokenizer`` and the version of the library that applies it."""
    with open(tokenizer, "rb") as file:
        return hashlib.sha256(file.read() + version(_library(tokenizer)).encode()).hexdigest()


@lru_cache(maxsize=2)
def counter(tokenizer: str) -> Callable[[bytes], int]:
    """Counts the tokens of a UTF-8 text as the library of ``tokenizer`` does, without begin, end or added tokens."""
    if _library(tokenizer) == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=os.fspath(tokenizer))
        return lambda text: len(pieces.encode(text.decode()))
    encode = encoder(tokenizer).encode
    return lambda text: len(encode(text)) // 4


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts stored in the folder ``cache`` for the tokenizer with this digest, once per text."""
    try:
        stored = spark.read.schema(CACHED).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHED)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _content(text: str) -> Column:
    """What is counted and digested: a missing text is an empty one."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, n_bytes (UTF-8) and n_tokens.

    ``tokenizer`` is a vocabulary file present on every machine and ``cache`` a folder that all of them share; it is
    made if it is missing. Whole texts are encoded. A null text counts as empty. Every row gets a count, also if its key
    is null or repeated. If two runs add the same text at once, it is stored twice and read once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([tokens(t.as_py()) for t in batch.column(1)], pa.int64())], ["digest", "n_tokens"])

    digest = F.unhex(F.sha2(_content(text), 256)).alias("digest")
    own = tokenizer_digest(tokenizer)
    rows = staged(docs.select(key, F.octet_length(_content(text)).cast("bigint").alias("n_bytes"), digest), "text_digests")
    texts = docs.select(digest, _content(text).alias("content")).dropDuplicates(["digest"])
    missing = texts.join(cached_counts(docs.sparkSession, cache, own), "digest", "left_anti")
    counted = missing.mapInArrow(count, "digest binary, n_tokens bigint").withColumn("tokenizer", F.lit(own))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = cached_counts(docs.sparkSession, cache, own)
    often = rows.groupBy("digest").count().where(F.col("count") > rows.count() / OFTEN).join(counts, "digest").select("digest", F.col("n_tokens").alias("_often"))
    known = rows.join(F.broadcast(often), "digest", "left")
    rest = known.where("_often is null").join(counts, "digest")
    return known.where("_often is not null").select(key, "n_bytes", F.col("_often").alias("n_tokens")).unionByName(rest.select(key, "n_bytes", "n_tokens"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result as a table and
reads it back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import language, line_dedup, mixing, near_duplicates, packing
from riskforge.llm.staging import staged
from riskforge.llm.tokens import tokenizer_file
from riskforge.sources.tables import read_table

# A clear language scores this many times what each would get if all were equally likely.
CLEAR_LANGUAGE = 1.2


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a clear language; ``lang`` becomes the language found.

    If no document names its language, there is nothing to learn from, and all documents with letters stay.
    """
    model = language.train(docs.select("text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = CLEAR_LANGUAGE / len(model.labels) if len(model.labels) > 1 else 0.0
    found = language.identify(docs, model).where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= least))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's boilerplate lines out of its documents."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources so that the sources' tokens follow the target mix, and stores them mixed."""
    return mixing.lay_out_blocks(mixing.mix_sources(docs, mixing.word_count("text"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir`` and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

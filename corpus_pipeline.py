"""Prepares a training corpus: from raw documents to a mixed, tokenised data set.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, in the columns of ``documents``; the last
one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.llm import language_id
from temporal_marts.llm.common import WORD, checkpointed, read, small_batches, stored_tables
from temporal_marts.llm.mixing import mixed_documents
from temporal_marts.llm.pieces import load_vocabulary
from temporal_marts.llm.sentencepiece_codec import encode
from temporal_marts.llm.simhash import near_duplicates
from temporal_marts.llm.substring_dedup import drop_repeats


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or without a clear language; fills in a missing ``lang``."""
    small_batches(spark)
    model = language_id.learn(docs, load_vocabulary())
    clear = (F.col("_found.language") != language_id.UNKNOWN) & (F.col("_found.score") >= 0.5)
    names = [F.coalesce("lang", "_found.language").alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns]
    return docs.withColumn("_found", model.predict(F.col("text"))).filter(clear).select(*names)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Different texts that share an id are told apart.  A row without an id is
    kept only if no row of its group has one.
    """
    small_batches(spark)
    # Ordered by id, rows without one last.
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicates(keyed, "_key", shingle=4, distance=4)
    copies = groups.filter("_key != component_id").select("_key").distinct()
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; drops documents with nothing left."""
    small_batches(spark)
    return drop_repeats(docs, min_words=50).filter(F.col("text").rlike(WORD)).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents by source weight, in the order of the mix; some occur several times."""
    return mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    small_batches(spark)
    return encode(docs.select("doc_id", "lang", "source", "text"), load_vocabulary()).drop("text")


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, tables_dir, "documents")
    with stored_tables(spark) as store:
        for number, (_, stage) in enumerate(STAGES[:-1]):
            docs = store(stage(spark, docs, tables_dir), f"stage{number}")
        return checkpointed(STAGES[-1][1](spark, docs, tables_dir))

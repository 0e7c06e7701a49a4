"""The training-data operators applied to the tables of a folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.llm import language_id, toxicity
from temporal_marts.llm.common import WORD, id_bucket, read, small_batches, word_count
from temporal_marts.llm.line_dedup import document_key, keep_bitmaps, kept_lines
from temporal_marts.llm.mixing import mix
from temporal_marts.llm.periodic_runs import periodic_runs
from temporal_marts.llm.pieces import load_vocabulary
from temporal_marts.llm.quality_rules import judge_quality
from temporal_marts.llm.ranked_search import ranked_search
from temporal_marts.llm.sentencepiece_codec import decode, encode
from temporal_marts.llm.sharding import shard
from temporal_marts.llm.simhash import near_duplicates
from temporal_marts.llm.substring_dedup import changed_texts
from temporal_marts.llm.url_filter import filter_urls
from temporal_marts.llm.vector_search import top_k

SHARDS = 40


def reference_sql(report: str) -> str:
    """What a report of this module returns, as plain SQL over the tables by name."""
    return Path(__file__).parent.joinpath("sql", f"{report}.sql").read_text(encoding="utf-8")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic counts and the verdict of the quality rules for every document."""
    return judge_quality(read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation."""
    return filter_urls(read(spark, tables_dir, "pages"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, equal texts together."""
    return shard(read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("finishes")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    small_batches(spark)
    return near_duplicates(read(spark, tables_dir, "documents"), shingle=4, distance=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and what is left."""
    small_batches(spark)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    digest = lambda text: F.sha2(F.array_join(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), " "), 256)
    body = F.coalesce("text", F.lit(""))
    changed = changed_texts(docs, min_words=50).select(
        F.col("document").alias("doc_id"), "text_hash", "n_removed", digest(F.col("kept")).alias("kept_sha256")
    )
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"), digest(body).alias("sha256")
    )
    return whole.join(changed, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    small_batches(spark)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.learn(toxicity.labelled_texts(docs, labels), population=toxicity.text_counts(docs, labels))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    small_batches(spark)
    docs = read(spark, tables_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = language_id.learn(docs.filter(~held_out), load_vocabulary())
    return docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to the very same text."""
    small_batches(spark)
    vocabulary = load_vocabulary()
    encoded = encode(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").alias("n_tokens"),
        decode(F.col("token_ids"), vocabulary).eqNullSafe(F.col("text")).alias("decodes"),
        "token_ids",
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    small_batches(spark)
    return ranked_search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document stand in ten documents or more, and what is left without them."""
    small_batches(spark)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"), *document_key("doc_id", "text"))
    found = rows.join(keep_bitmaps(docs, min_documents=10), ["document", "text_hash"], "left")
    # Texts that lose nothing do not pass through Python.
    changed = kept_lines(F.when(F.col("keep").isNotNull(), F.col("body")), F.col("keep"))
    return found.select(
        "doc_id",
        F.size(F.split("body", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(F.coalesce(changed, "body"), 256).alias("kept_sha256"),
    )


def repetition(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the one repeated most, and digests of all and of what is left."""
    small_batches(docs.sparkSession)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.reduce("found.runs", F.col("found.runs")[0], lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("found.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
        .withColumn("most", F.when(F.size("found.runs") > 0, most))
        .select(
            "doc_id",
            F.size("found.runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
    )

"""Quality rules: drop texts whose make-up diverges from that of their language.

Every text gets two histograms: its characters by class and its words by
entry of a list of common words.  The reference of a language is the median
histogram of its distinct texts that pass the basic rules, so that junk among
them hardly moves it.  A text is kept if
its Jensen-Shannon distance to the reference stays within a limit for both
histograms.  Short texts scatter more, so both limits widen by
``slack / n_words``, and texts under ``min_words`` fail the basic rules
without being judged by distance.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.common import WORD, checkpointed

# Very frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is for that was with be by on it "
    "der die und den von das mit sich des auf nicht ein "
    "le et les un pour dans que est une du par la "
    "el los las se del por con para al lo y como de en"
).split()

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
# Characters by class; all others, mostly lower-case letters, form one more class.
CHARACTER_CLASSES = (
    WHITE_SPACE,
    SYMBOLS,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÀÂÇÈÉÊÎÔÁÍÓÚÑ",
    "0123456789",
    ".,;:?'\"()-",
    "!=+~^_{}[]\\@/",
)


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.155
    max_word_distance: float = 0.35
    slack: float = 7.0


def text_features(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus the basic counts and both histograms of each text.

    Windows of three words are compared by hash, next to each other after a
    sort, so a long text costs little more than its share of words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    removed = [F.length(body) - F.length(F.translate(body, c, "")) for c in CHARACTER_CLASSES]
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    split = docs.select(
        *keep,
        F.xxhash64(body).alias("text_hash"),
        F.length(body).alias("n_characters"),
        F.array(*removed).alias("class_counts"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
    )
    common = F.array(*map(F.lit, COMMON_WORDS))
    windows = split.select(
        *keep,
        "text_hash",
        "n_characters",
        "class_counts",
        "n_dup_lines",
        F.size("words").cast("long").alias("n_words"),
        F.transform(
            F.filter(F.transform("words", F.lower), lambda w: w.isin(COMMON_WORDS)),
            lambda w: F.array_position(common, w).cast("int"),
        ).alias("common"),
        F.expr(
            "CASE WHEN size(words) > 3 THEN sort_array(transform(sequence(0, size(words) - 3), i ->"
            " struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS start))) END"
        ).alias("windows"),
    )
    repeated = windows.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash"
            " OR w.hash <=> get(windows, i + 1).hash), w -> w.start))"
        ),
    )
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.expr(
        "aggregate(zip_with(starts, slice(starts, 2, greatest(size(starts) - 1, 0)),"
        " (a, b) -> coalesce(least(b - a, 3), 3)), 0, (sum, n) -> sum + n)"
    )
    word_counts = [F.size("common") - F.size(F.array_remove("common", i + 1)) for i in range(len(COMMON_WORDS))]
    classes = [F.get("class_counts", F.lit(i)) for i in range(len(CHARACTER_CLASSES))]
    return repeated.select(
        *keep,
        "text_hash",
        "n_words",
        (F.col("n_characters") - classes[0]).cast("long").alias("word_chars"),
        classes[1].cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat("class_counts", F.array(F.col("n_characters") - sum(classes))).alias("character_counts"),
        F.concat(F.array(*word_counts), F.array(F.col("n_words").cast("int") - F.size("common"))).alias("word_counts"),
    )


def _shares(counts: str, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    return F.expr(
        f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) ->"
        " if(x > 0, x * log2(2 * x / (x + y)), 0D) + if(y > 0, y * log2(2 * y / (x + y)), 0D)),"
        " 0D, (sum, v) -> sum + v) / 2))"
    )


def language_references(features: DataFrame) -> DataFrame:
    """Median histograms per language, scaled to a sum of 1, with one vote for each distinct text."""
    votes = features.filter(~F.col("base_failed")).dropDuplicates(["language", "text_hash"])
    medians = []
    for name, total in (("character", "n_characters"), ("word", "n_words")):
        medians.append(
            votes.select("language", F.posexplode(_shares(f"{name}_counts", F.col(total))).alias("at", "share"))
            .groupBy("language", F.lit(name).alias("kind"), "at")
            .agg(F.percentile_approx("share", 0.5, 1000).alias("share"))
        )
    in_order = F.transform(
        F.sort_array(F.collect_list(F.struct("at", "share"))), lambda entry: entry["share"]
    )
    references = medians[0].union(medians[1]).groupBy("language").pivot("kind", ["character", "word"]).agg(in_order)

    def scaled(kind: str) -> Column:
        total = F.aggregate(kind, F.lit(0.0), lambda a, b: a + b)
        return F.transform(kind, lambda share: F.when(total > 0, share / total).otherwise(share)).alias(f"{kind}_reference")

    return references.select("language", scaled("character"), scaled("word"))


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """One row per document: basic counts, ``base_failed``, both distances, ``kept``.

    A NULL text counts as empty and fails the basic rules.  Documents without
    a language form a group of their own.  Where a language has no text that
    passes the basic rules there is no reference, and nothing of it is kept.
    Repeated rows are judged alike; other columns of ``docs`` are ignored.
    """
    source = docs.select(
        F.col(id_column).alias("document"), F.coalesce(F.col(language), F.lit("")).alias("language"), F.col(text).alias("body")
    )
    features = text_features(source, "body", ["document", "language"])
    features = checkpointed(
        features.withColumns(
            {
                "n_characters": F.aggregate("character_counts", F.lit(0), lambda a, b: a + b),
                "base_failed": (F.col("n_words") < limits.min_words)
                | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
            }
        )
    )
    judged = (
        features.join(language_references(features), "language", "left")
        .withColumn("character_shares", _shares("character_counts", F.col("n_characters")))
        .withColumn("word_shares", _shares("word_counts", F.col("n_words")))
        .withColumn("character_distance", F.when(~F.col("base_failed"), distance("character_shares", "character_reference")))
        .withColumn("word_distance", F.when(~F.col("base_failed"), distance("word_shares", "word_reference")))
    )
    room = limits.slack / F.greatest("n_words", F.lit(1))
    close = (F.col("character_distance") <= limits.max_character_distance + room) & (
        F.col("word_distance") <= limits.max_word_distance + room
    )
    return judged.select(
        F.col("document").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce(~F.col("base_failed") & close, F.lit(False)).alias("kept"),
        "character_distance",
        "word_distance",
    )

"""Substring deduplication by seed and extend.

Each text gives seeds: short runs of words picked by winnowing, so that every
passage of ``min_words`` holds a seed chosen by its content alone.  Seeds that
occur in several texts join documents.  Each place of such a seed is set beside
its place in the earliest document, and the match is extended word by word both
ways.  Matches of ``min_words`` or more go from the later document; those that
touch or overlap form one maximal repeat.

Passages that differ from the earliest document may still occur in another one.
They alone are looked up among each other by their hashes, so no pair of
documents needs comparing and no repeat is lost.

Copies of a whole text are found first by its hash and need no seeds, so a
very common text costs one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed, stored_tables, word_count
from temporal_marts.llm.word_hashes import hash_runs, hash_words, word_spans

SEED_WORDS = 12
CHECK = 0x5851F42D4C957F2D
# A seed with more than this share of all places is common; there are at most 1,000 such seeds.
COMMON_SHARE = 0.001
# Places that a Python worker hands back at a time; a long text may have very many.
ROWS_AT_ONCE = 10_000

ANCHORS = "seed long, earliest boolean, document long, text_hash long, place int, low int, high int, words binary"
MATCHES = "document long, text_hash long, low int, high int, passage long, check int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def seed_places(runs: np.ndarray, min_words: int) -> np.ndarray:
    """Where the seed of every passage of ``min_words`` lies: its run of least hash, the first of equal ones."""
    width = min_words - SEED_WORDS + 1
    if len(runs) < width:
        return np.empty(0, np.int64)
    order = np.argsort(runs, kind="stable")
    rank = np.empty(len(runs), np.int64)
    rank[order] = np.arange(len(runs))
    return order[_sliding_least(rank, width)]


def _seed_rows(min_words: int):
    width = min_words - SEED_WORDS + 1

    def seeds(text: str) -> np.ndarray:
        runs = hash_runs(hash_words(text), SEED_WORDS)
        return np.unique(_sliding_least(runs, width)) if len(runs) >= width else runs[:0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(text) for text in batch["body"]]
            yield pd.DataFrame(
                {
                    "seed": np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64),
                    "text_hash": np.repeat(batch["text_hash"].to_numpy(np.int64), [len(x) for x in found]),
                }
            )

    return run


def _anchors(min_words: int):
    """Every place of a shared seed, with the words that its passages can reach.

    ``low`` and ``high`` are the first and last start of the passages that have
    this place as their seed.  ``earliest`` marks the place that all others of
    the seed are compared with.
    """
    reach = min_words - SEED_WORDS

    def table(parts: list[tuple]) -> pd.DataFrame:
        names = ("seed", "earliest", "document", "text_hash", "place", "low", "high", "words")
        columns = dict(zip(names, map(np.concatenate, zip(*parts))))
        return pd.DataFrame(columns | {"words": [w.tobytes() for w in columns["words"]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            for document, text_hash, body, shared, own in batch.itertuples(index=False):
                words = hash_words(body)
                runs = hash_runs(words, SEED_WORDS)
                # Places never go back from one passage to the next, so each has one range of passages.
                all_places = seed_places(runs, min_words)
                low = np.flatnonzero(np.diff(all_places, prepend=-1))
                high = np.r_[low[1:], len(all_places)] - 1
                used = np.isin(runs[all_places[low]].view(np.int64), shared)
                places, low, high = all_places[low][used], low[used], high[used]
                seeds = runs[places].view(np.int64)
                earliest = np.zeros(len(places), bool)
                if len(own):
                    earliest[np.unique(seeds, return_index=True)[1]] = True
                    earliest &= np.isin(seeds, own)
                padded = np.pad((words >> np.uint64(32)).astype(np.uint32), reach)
                around = np.lib.stride_tricks.sliding_window_view(padded, min_words + reach)
                for start in range(0, len(places), ROWS_AT_ONCE):
                    columns = (x[start : start + ROWS_AT_ONCE] for x in (seeds, earliest, places, low, high))
                    seed, first, place, begin, end = columns
                    ids = (np.full(len(seed), x, np.int64) for x in (document, text_hash))
                    parts.append((seed, first, *ids, place, begin, end, around[place]))
                    size += len(seed)
                    if size >= ROWS_AT_ONCE:
                        yield table(parts)
                        parts, size = [], 0
        if parts:
            yield table(parts)

    return run


def _extended(min_words: int):
    """Extends matches both ways from their seed.

    Gives the range of passages that match the earliest document, without a
    hash, if that is another document; and each passage that does not match, with its hash.
    """
    reach = min_words - SEED_WORDS
    span = min_words + reach

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            here = np.frombuffer(b"".join(batch["words"]), np.uint32).reshape(-1, span)
            there = np.frombuffer(b"".join(batch["first_words"]), np.uint32).reshape(-1, span)
            same = here == there
            left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
            place, low, high = (batch[c].to_numpy(np.int64) for c in ("place", "low", "high"))
            begin, end = np.maximum(low, place - left), np.minimum(high, place + right - min_words)
            matched = begin <= end
            ids = batch[["document", "text_hash"]]

            repeated = matched & (batch["document"] > batch["first_document"]).to_numpy()
            yield ids[repeated].assign(
                low=begin[repeated], high=end[repeated], passage=pd.array([None] * repeated.sum(), "Int64"), check=0
            )

            start = place[:, None] - reach + np.arange(reach + 1)
            other = (start >= low[:, None]) & (start <= high[:, None])
            other &= ~(matched[:, None] & (start >= begin[:, None]) & (start <= end[:, None]))
            row, column = np.nonzero(other)
            words, at = here.reshape(-1).astype(np.uint64), row * span + column
            yield ids.iloc[row].assign(
                low=start[row, column],
                high=start[row, column],
                passage=pd.array(hash_runs(words, min_words)[at].view(np.int64), "Int64"),
                check=(hash_runs(words, min_words, CHECK)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
            )

    return run


def _cut(min_words: int):
    @F.pandas_udf("n_removed long, kept string")
    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        out = []
        for body, low, high in zip(texts, lows, highs):
            data = body.encode("utf-8", "replace")
            begin, _ = word_spans(np.frombuffer(data, np.uint8))
            edges = np.zeros(len(begin) + 1, np.int64)
            np.add.at(edges, low, 1)
            np.add.at(edges, np.asarray(high, np.int64) + min_words, -1)
            gone = np.cumsum(edges)[:-1] > 0
            # A maximal repeat goes with the white space after it.
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            bounds = [0, *np.r_[begin, len(data)][turns].tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            out.append((int(gone.sum()), kept.decode("utf-8")))
        return pd.DataFrame(out, columns=["n_removed", "kept"])

    return cut


def _beside_earliest(anchors: DataFrame, holders: DataFrame) -> DataFrame:
    """Each place of a seed with the words around its place in the earliest document.

    Common seeds are joined by broadcast, so that none of them fills one task.
    """
    common = F.broadcast(
        holders.groupBy("seed").count().filter(F.col("count") > COMMON_SHARE * holders.count()).select("seed")
    )
    first = anchors.filter("earliest").select("seed", F.col("document").alias("first_document"), F.col("words").alias("first_words"))
    later = anchors.filter("NOT earliest").drop("earliest")
    of_common = later.join(F.broadcast(first.join(common, "seed", "left_semi")), "seed")
    return of_common.unionByName(later.join(common, "seed", "left_anti").join(first, "seed"))


def changed_texts(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``document``, ``text_hash``, ``n_removed`` and ``kept`` for the texts that repeat an earlier one.

    A word goes if any passage of ``min_words`` that covers it also occurs in a
    document with a smaller id; white space between kept words stays.  Texts
    that lose nothing are not listed, nor are NULL texts and rows without an id.

    Words are compared by 32 bits of their hash: of four billion matches, about
    one is taken to be a word longer than it is.
    """
    source = docs.filter(F.col(id_column).isNotNull() & F.col(text).isNotNull()).select(
        F.col(id_column).alias("document"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body")
    )
    texts = checkpointed(
        source.select("document", "text_hash", F.octet_length("body").alias("length"), word_count(F.col("body")).alias("n_words"))
    )
    first = texts.groupBy("text_hash", "length").agg(F.min("document").alias("first"))
    copies = (
        texts.filter(F.col("n_words") >= min_words)
        .join(first, ["text_hash", "length"])
        .filter("document > first")
        .select("document", "text_hash", F.col("n_words").alias("n_removed"), F.lit("").alias("kept"))
        .distinct()
    )
    with stored_tables(docs.sparkSession) as store:
        rows = store(source.select("body", "text_hash").mapInPandas(_seed_rows(min_words), "seed long, text_hash long"), "seeds")
        shared = (
            rows.groupBy("seed").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).filter("low != high")
        )
        held = store(rows.join(shared.select("seed"), "seed").distinct().join(first, "text_hash"), "shared_seeds")
        holder = F.struct("first", "text_hash")
        earliest = held.groupBy("seed").agg(F.min(holder).alias("earliest"))
        marked = (
            held.join(earliest, "seed")
            .groupBy(F.col("first").alias("document"), "text_hash")
            .agg(
                F.collect_list("seed").alias("seeds"),
                F.collect_list(F.when(holder == F.col("earliest"), F.col("seed"))).alias("own"),
            )
        )
        # A fifth or so of all texts; the rest is not looked at again.
        candidates = store(
            source.join(marked, ["document", "text_hash"])
            .select("document", "text_hash", "body", "seeds", "own")
            .dropDuplicates(["document", "text_hash"]),
            "candidates",
        )
        anchors = store(candidates.mapInPandas(_anchors(min_words), ANCHORS), "anchors")
        matches = store(_beside_earliest(anchors, held).mapInPandas(_extended(min_words), MATCHES), "matches")
        others = matches.filter("passage IS NOT NULL")
        owners = (
            others.groupBy("passage", "check")
            .agg(F.min("document").alias("owner"), F.max("document").alias("last"))
            .filter("owner < last")
            .drop("last")
        )
        repeats = (
            others.join(owners, ["passage", "check"])
            .filter("owner < document")
            .select("document", "text_hash", "low", "high")
            .union(matches.filter("passage IS NULL").select("document", "text_hash", "low", "high"))
            .groupBy("document", "text_hash")
            .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
        )
        shorter = (
            candidates.select("document", "text_hash", "body")
            .join(repeats, ["document", "text_hash"])
            .select("document", "text_hash", _cut(min_words)("body", "lows", "highs").alias("cut"))
            .select("document", "text_hash", "cut.*")
        )
        return checkpointed(copies.union(shorter))


def drop_repeats(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; see ``changed_texts``.

    All rows and columns stay.  A text whose every word repeats becomes empty.
    """
    changed = changed_texts(docs, min_words, id_column, text).select(
        F.col("document").alias("_document"), F.col("text_hash").alias("_hash"), F.col("kept").alias("_kept")
    )
    same = (F.col(id_column) == F.col("_document")) & (F.xxhash64(text) == F.col("_hash"))
    return docs.join(changed, same, "left").select(
        *(F.coalesce("_kept", text).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns)
    )

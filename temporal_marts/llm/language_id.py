"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces; a forward
pass along the letters gives it without listing them.  The same pass run both
ways gives the expected counts from which the probabilities are learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed
from temporal_marts.llm.pieces import SPACE, PieceTrie, Vocabulary

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST = 32
WORDS_AT_ONCE = 20_000
BROADCAST_ROWS = 1_000_000
# Price of a letter that no piece stands for, alike in all languages.
UNLISTED = 1e-9


class Lattice:
    """All segmentations of a batch of words.  Any single letter may stand for an unlisted piece."""

    def __init__(self, words: list[str], trie: PieceTrie, unlisted: int):
        marked = [SPACE + w for w in words]
        letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) for w in marked])
        word = np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)
        start, end, piece = trie.edges(letters, ends[word])
        alone = np.arange(len(letters))
        start, end = np.r_[start, alone], np.r_[end, alone + 1]
        piece = np.r_[piece, np.full(len(letters), unlisted, np.int32)]
        # A word of n letters has n + 1 places between which its pieces lead.
        owner = word[start]
        self.first = ends - lengths + np.arange(len(words))
        self.last = self.first + lengths
        self.source, self.target, self.piece, self.owner = start + owner, end + owner, piece, owner
        self.places = len(letters) + len(words)

    def _sums(self, prices: np.ndarray, backward: bool) -> np.ndarray:
        source, target = (self.target, self.source) if backward else (self.source, self.target)
        begin = self.last if backward else self.first
        out = np.zeros((self.places, prices.shape[1]))
        out[begin] = 1
        distance = np.abs(target - begin[self.owner]).astype(np.int16)
        order = np.lexsort((target, distance))
        source, target, price = source[order], target[order], self.piece[order]
        groups = np.flatnonzero(np.diff(distance[order], prepend=-1, append=-1))
        for a, b in zip(groups[:-1], groups[1:]):
            ends = target[a:b]
            heads = np.flatnonzero(np.diff(ends, prepend=-1))
            out[ends[heads]] = np.add.reduceat(out[source[a:b]] * prices[price[a:b]], heads)
        return out

    def likelihoods(self, prices: np.ndarray) -> np.ndarray:
        """Log probability of every word in every language."""
        return np.log(np.maximum(self._sums(prices, False)[self.last], 1e-300))

    def expected_counts(self, prices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, given how often each language has each word."""
        forward, backward = self._sums(prices, False), self._sums(prices, True)
        share = counts / np.maximum(forward[self.last], 1e-300)
        used = forward[self.source] * prices[self.piece] * backward[self.target] * share[self.owner]
        return np.stack([np.bincount(self.piece, c, len(prices)) for c in used.T], axis=1)


def _cut(words: list[str]) -> list[str]:
    """The words, longer ones in parts of ``LONGEST`` letters."""
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: dict[str, int]
    prices: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``language`` and ``score``, its share of the likelihood.

        A text that is NULL or has no letter gives ``und`` with score 0, and so
        does any text if no language was learned.
        """
        languages, pieces, prices = self.languages, self.pieces, self.prices

        def scores(texts: list[list[str]], trie: PieceTrie) -> np.ndarray:
            words = np.array([w for t in texts for w in t], object)
            codes, distinct = pd.factorize(words)
            values = np.concatenate(
                [
                    Lattice(distinct[i : i + WORDS_AT_ONCE].tolist(), trie, len(prices) - 1).likelihoods(prices)
                    for i in range(0, len(distinct), WORDS_AT_ONCE)
                ]
            )
            starts = np.cumsum([0, *map(len, texts[:-1])])
            return np.add.reduceat(values[codes], starts)

        @F.pandas_udf("language string, score double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            trie = PieceTrie(pieces)
            for batch in batches:
                out = [(UNKNOWN, 0.0)] * len(batch)
                waiting: list[tuple[int, list[str]]] = []

                def settle() -> None:
                    if waiting:
                        sums = scores([w for _, w in waiting], trie)
                        shares = np.exp(sums - sums.max(axis=1)[:, None])
                        shares /= shares.sum(axis=1)[:, None]
                        best = shares.argmax(axis=1)
                        for (at, _), chosen, share in zip(waiting, best, shares.max(axis=1)):
                            out[at] = (languages[chosen], float(share))
                        waiting.clear()

                held = 0
                for at, text in enumerate(batch):
                    words = LETTERS.findall(text.lower()) if text and languages else []
                    if any(map(str.isalpha, words)) or any(map(str.isalpha, "".join(words))):
                        waiting.append((at, _cut(words)))
                        held += len(words)
                        if held > 400_000:
                            settle()
                            held = 0
                settle()
                yield pd.DataFrame(out, columns=["language", "score"])

        # Keeps a filter on the result from running the prediction a second time.
        return of.asNondeterministic()(text)


def _expected(pieces: dict[str, int], prices: np.ndarray):
    """How often the words of a batch use each piece in each language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, used = PieceTrie(pieces), np.zeros_like(prices)
        for batch in batches:
            row, words = pd.factorize(batch["word"])
            column, times = batch["language"].to_numpy(), batch["times"].to_numpy(float)
            for i in range(0, len(words), WORDS_AT_ONCE):
                part = words[i : i + WORDS_AT_ONCE].tolist()
                own = (row >= i) & (row < i + len(part))
                table = np.zeros((len(part), prices.shape[1]))
                np.add.at(table, (row[own] - i, column[own]), times[own])
                used += Lattice(part, trie, len(prices) - 1).expected_counts(prices, table)
        piece, language = np.nonzero(used)
        yield pd.DataFrame({"piece": piece, "language": language, "used": used[piece, language]})

    return run


def small(rows: DataFrame) -> DataFrame:
    """``rows`` to be broadcast, unless there are too many; what they are joined with then stays where it is."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def sampled_texts(labelled: DataFrame, text: str, language: str, max_texts: int) -> DataFrame:
    """``language`` and ``body`` of at most ``max_texts`` different texts of each language, picked by hash."""
    texts = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.xxhash64(text).alias("pick"), F.col(text).alias("body")
    )
    # Hashes are spread evenly: a threshold leaves little more than ``max_texts``
    # a language, so no task ranks a whole language.
    share = small(checkpointed(texts.groupBy("language").agg((1.5 * max_texts / F.approx_count_distinct("pick")).alias("share"))))
    order = W.partitionBy("language").orderBy("pick")
    picked = small(checkpointed(
        texts.select("language", "pick")
        .join(share, "language")
        .filter(F.col("pick") / 2.0**64 + 0.5 <= F.col("share"))
        .groupBy("language", "pick")
        .count()
        .withColumn("at", F.row_number().over(order))
        .filter(F.col("at") <= max_texts)
        .select("language", "pick")
    ))
    return texts.join(picked, ["language", "pick"], "left_semi").dropDuplicates(["language", "pick"]).select("language", "body")


def learn(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    language: str = "lang",
    max_texts: int = 400,
    rounds: int = 4,
) -> LanguageModel:
    """Piece probabilities from at most ``max_texts`` texts of each language, picked by hash.

    Every word of these texts takes part as a whole; words of more than
    ``LONGEST`` letters are cut into parts as in prediction.  Expected counts
    are summed in Spark, so the driver holds one number per piece and language.
    Rows without a text or language are left out.
    """
    word = F.explode(F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}+"), F.lit(0)))
    parts = f"explode(transform(sequence(0, (length(word) - 1) div {LONGEST}), i -> substring(word, int({LONGEST} * i + 1), {LONGEST})))"
    words = checkpointed(
        sampled_texts(labelled, text, language, max_texts)
        .select("language", word.alias("word"))
        .select("language", F.expr(parts).alias("word"))
        .groupBy("language", "word")
        .agg(F.count("*").alias("times"))
    )
    languages = tuple(sorted(r["language"] for r in words.select("language").distinct().collect()))
    number = F.array_position(F.lit(list(languages)), F.col("language")) - 1 if languages else F.lit(0)
    counted = words.select("word", number.cast("int").alias("language"), "times")
    pieces = [p for p, plain in zip(vocabulary.pieces, vocabulary.plain) if plain and p.lower() == p]
    numbers = {p: i for i, p in enumerate(pieces) if p.strip(SPACE).isalpha() or p == SPACE}
    prices = np.full((len(pieces) + 1, max(len(languages), 1)), 1 / len(pieces))
    prices[-1] = UNLISTED
    for _ in range(rounds if languages else 0):
        sums = (
            counted.mapInPandas(_expected(numbers, prices), "piece int, language int, used double")
            .groupBy("piece", "language")
            .agg(F.sum("used").alias("used"))
            .toPandas()
        )
        used = np.zeros_like(prices)
        used[sums["piece"], sums["language"]] = sums["used"]
        # Pieces that a language lacks keep a small share of their overall use.
        used[-1] = 0
        overall = used.sum(axis=1, keepdims=True) / used.sum()
        used = used / used.sum(axis=0) + 1e-3 * overall + 1e-8
        prices = used / used.sum(axis=0)
        prices[-1] = UNLISTED
    return LanguageModel(languages, numbers, prices)

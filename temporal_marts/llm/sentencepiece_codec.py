"""SentencePiece encoding and decoding by a max-plus parallel scan.

A text becomes the pieces with the highest total score.  Most places in a text
are borders that no piece can cross, such as the one before a space; the parts
between them are solved once per distinct part.

A giant text is split into chunks of fixed length, wherever the cuts fall.
The piece that crosses a cut may reach some letters into the next chunk, and
that number is the state at the border.  Each chunk yields a matrix with the
best score from every state before it to every state after it.  Matrices
combine associatively with maximum for sum and sum for product, which gives
the states at all borders.  Then every chunk is cut into pieces on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.pieces import SPACE, PieceTrie, Vocabulary

CHUNK = 1 << 15
PARTS_AT_ONCE = 10_000
LETTERS_AT_ONCE = 1_000_000
UNLISTED_PENALTY = 10


class BestCuts:
    """The best-scoring pieces of several strings at once."""

    def __init__(self, texts: list[str], coder: Coder):
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(texts)), lengths)
        start, end, piece = coder.trie.edges(letters, ends[owner])
        # A letter without a piece of its own is written as bytes.
        unlisted = np.ones(len(letters), bool)
        unlisted[start[end == start + 1]] = False
        alone = np.flatnonzero(unlisted)
        score = np.r_[coder.scores[piece], np.full(len(alone), coder.unlisted)]
        self.piece = np.r_[piece.astype(np.int64), len(coder.scores) + letters[alone]]
        start, end = np.r_[start, alone], np.r_[end, alone + 1]
        self.first = ends - lengths + np.arange(len(texts))
        self.last = self.first + lengths
        self.source, target = start + owner[start], end + owner[start]
        self.best = np.full(len(letters) + len(texts), -np.inf)
        self.best[self.first] = 0
        self.choice = np.zeros(len(self.best), np.int64)
        distance = target - self.first[owner[start]]
        order = np.lexsort((self.source, target, distance))
        steps = np.flatnonzero(np.diff(distance[order], prepend=-1, append=-1))
        for a, b in zip(steps[:-1], steps[1:]):
            edges = order[a:b]
            heads = np.flatnonzero(np.diff(target[edges], prepend=-1))
            totals = self.best[self.source[edges]] + score[edges]
            most = np.maximum.reduceat(totals, heads)
            group = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(edges)]))
            winners = np.flatnonzero(totals == most[group])
            winners = winners[np.flatnonzero(np.diff(group[winners], prepend=-1))]
            self.best[target[edges[heads]]] = most
            self.choice[target[edges[heads]]] = edges[winners]

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all strings in a row, and how many each string has."""
        word, at = np.arange(len(self.first)), self.last
        words, found = [word[:0]], [word[:0]]
        while True:
            on = at > self.first[word]
            word, at = word[on], at[on]
            if not len(word):
                break
            edge = self.choice[at]
            words.append(word)
            found.append(self.piece[edge])
            at = self.source[edge]
        owner = np.concatenate(words[::-1])
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found[::-1])[order], np.bincount(owner, minlength=len(self.first))


class Coder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        # Inside the library a space is a space, so that a literal "▁" in a text stays one.
        plain = {p.replace(SPACE, " "): i for i, p in enumerate(vocabulary.pieces) if vocabulary.plain[i]}
        self.trie = PieceTrie(plain)
        self.scores = np.array(vocabulary.scores)
        self.unlisted = min(self.scores[list(plain.values())]) - UNLISTED_PENALTY
        self.states = max(map(len, plain))
        self.bytes_from = vocabulary.bytes_from
        self.written = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(vocabulary.pieces, vocabulary.plain)]
        for byte in range(256):
            self.written[self.bytes_from + byte] = bytes([byte])
        if any(re.search(r"[^ ] ", p) for p in plain):
            raise ValueError("pieces that continue after a space are not supported")
        lines = any("\n" in p for p in plain if len(p) > 1)
        self.parts = re.compile(r" *[^ ]+| +" if lines else r" *[^ \n]+| +|\n")

    def _as_bytes(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces letters without a piece by the pieces of their bytes."""
        unlisted = np.flatnonzero(found >= len(self.scores))
        if not len(unlisted):
            return found, counts
        codes = [chr(c).encode() for c in (found[unlisted] - len(self.scores)).tolist()]
        width = np.ones(len(found), np.int64)
        width[unlisted] = [len(c) for c in codes]
        out = np.repeat(found, width)
        out[np.repeat(found >= len(self.scores), width)] = np.frombuffer(b"".join(codes), np.uint8) + self.bytes_from
        owner = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(owner, width, len(counts)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text as it stands, without a space put before it."""
        split = [self.parts.findall(t) for t in texts]
        codes, distinct = pd.factorize(np.array([p for parts in split for p in parts], object))
        solved = [
            self._as_bytes(*BestCuts(distinct[i : i + PARTS_AT_ONCE].tolist(), self).pieces())
            for i in range(0, len(distinct), PARTS_AT_ONCE)
        ]
        if not solved:
            return [np.empty(0, np.int32) for _ in texts]
        found = np.concatenate([s[0] for s in solved]).astype(np.int32)
        counts = np.concatenate([s[1] for s in solved])
        sizes = counts[codes]
        ends = np.cumsum(sizes)
        start = (np.cumsum(counts) - counts)[codes]
        ids = found[np.repeat(start - (ends - sizes), sizes) + np.arange(ends[-1])]
        stops = np.r_[0, ends][np.cumsum([len(parts) for parts in split])]
        return np.split(ids, stops[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding put first."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best scores of ``chunk`` without its first i letters and with j letters of ``ahead``."""
        out = np.full((self.states, self.states), -np.inf)
        borders = [m.start() for m in self.parts.finditer(chunk + ahead)]
        inner = [b for b in borders if self.states - 1 <= b <= len(chunk)]
        n = min(self.states, len(ahead) + 1)
        if not inner:
            # No border inside: follow the whole chunk from each state.
            entries = range(min(self.states, len(chunk) + len(ahead) + 1))
            cuts = BestCuts([(chunk + ahead)[i:] for i in entries], self)
            for i in entries:
                for j in range(n):
                    if len(chunk) + j >= i:
                        out[i, j] = cuts.best[cuts.first[i] + len(chunk) + j - i]
            return out
        left, right = inner[0], inner[-1]
        cuts = BestCuts([*(chunk[i:left] for i in range(self.states)), chunk[right:] + ahead], self)
        head = cuts.best[cuts.last[:-1]]
        at = cuts.first[-1] + len(chunk) - right
        codes, distinct = pd.factorize(np.array([*self.parts.findall(chunk[left:right])], object))
        middle = 0.0
        if len(distinct):
            parts = BestCuts(distinct.tolist(), self)
            middle = parts.best[parts.last][codes].sum()
        out[:, :n] = head[:, None] + middle + cuts.best[at : at + n][None, :]
        return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of two stacks of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def border_states(matrices: np.ndarray) -> np.ndarray:
    """The states at all borders of the best path from state 0 to state 0, by a scan over the matrices."""
    upto, step = matrices.copy(), 1
    while step < len(upto):
        upto[step:] = combine(upto[:-step], upto[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        states[k] = np.argmax(upto[k - 1][0] + matrices[k][:, states[k + 1]])
    return states


def _encode_texts(vocabulary: Vocabulary):
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = Coder(vocabulary)
        for texts in batches:
            out: list[np.ndarray | None] = []
            waiting, letters = [], 0
            for text in texts:
                waiting.append(text or "")
                letters += len(waiting[-1])
                if letters > LETTERS_AT_ONCE:
                    out += coder.encode(waiting)
                    waiting, letters = [], 0
            out += coder.encode(waiting)
            yield pd.Series([None if t is None else ids for t, ids in zip(texts, out)], dtype=object)

    return encode


def _encode_giants(texts: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """``key`` and ``ids`` for distinct giant texts given as ``key`` and ``body``."""
    states = max(len(p) for p, ok in zip(vocabulary.pieces, vocabulary.plain) if ok)

    @F.pandas_udf("array<double>")
    def transfer(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        coder = Coder(vocabulary)
        for chunks, aheads in batches:
            yield pd.Series([coder.transfer(c, a).ravel() for c, a in zip(chunks, aheads)])

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        found = border_states(np.stack(rows["matrix"].to_list()).reshape(-1, states, states))
        return pd.DataFrame({"key": rows["key"], "number": rows["number"], "enter": found[:-1], "leave": found[1:]})

    pieces = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    chunks = (
        texts.select("key", pieces.alias("chunks"))
        .select("key", F.posexplode("chunks").alias("number", "chunk"), "chunks")
        .select(
            "key",
            "number",
            "chunk",
            F.coalesce(F.left(F.get("chunks", F.col("number") + 1), F.lit(states - 1)), F.lit("")).alias("ahead"),
        )
        .repartition("key", "number")
    )
    # A matrix takes a small fixed share of its chunk's size.
    borders = (
        chunks.select("key", "number", transfer("chunk", "ahead").alias("matrix"))
        .groupBy("key")
        .applyInPandas(scan, "key string, number int, enter int, leave int")
    )
    own = F.concat(F.expr("substring(chunk, enter + 1)"), F.expr("left(ahead, leave)"))
    return (
        chunks.join(borders, ["key", "number"])
        .select("key", "number", _encode_texts(vocabulary)(own).alias("ids"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
        .select("key", F.flatten("parts.ids").alias("ids"))
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the piece ids of each text in a new last column ``ids``.

    Texts longer than ``chunk`` letters are encoded in chunks on several
    executors, each distinct text once.  A space goes before the text, as is
    usual for such vocabularies.  Letters without a piece become their UTF-8
    bytes, so ``decode`` gives back every text exactly.  NULL stays NULL and an
    empty text has no ids.  A column of ``docs`` that is called like ``ids`` is
    replaced.
    """
    docs = docs.drop(ids)
    body = F.when(F.col(text) == "", "").otherwise(F.concat(F.lit(" "), F.col(text)))
    giant = F.coalesce(F.length(text) >= chunk, F.lit(False))
    short = docs.filter(~giant).withColumn(ids, _encode_texts(vocabulary)(body))
    key = F.sha2(text, 256)
    long = docs.filter(giant)
    solved = _encode_giants(
        long.select(key.alias("key"), body.alias("body")).dropDuplicates(["key"]), vocabulary, chunk
    ).withColumnsRenamed({"key": "_key", "ids": "_ids"})
    return short.unionByName(
        long.join(solved, key == F.col("_key")).select(*(F.col(f"`{c}`") for c in docs.columns), F.col("_ids").alias(ids))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids; NULL for NULL."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = Coder(vocabulary)
        for rows in batches:
            yield pd.Series([None if r is None else coder.decode(r) for r in rows], dtype=object)

    return of(ids)

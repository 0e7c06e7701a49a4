"""Toxicity: misspelt lexicon terms, scored by the words around them.

The lexicon comes from labelled texts: words far more frequent in toxic ones.
Its trie is intersected with Levenshtein automata, so one walk along a word
finds every term within a few edits.  Words that clean texts use in their own
right are no misspellings.  A hit counts as quoted if it stands between a pair
of quotation marks, or near a word that surrounds terms in clean texts rather
than toxic ones, as words of reporting and disapproval do.  Quoted and direct
hits, exact and misspelt ones, enter a logistic regression as separate features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed

EDGES = "\"'`.,;:!?()[]{}<>*#$%&|=+~^_/\\-“”‘’«»„‚…—–"
QUOTES = re.compile("[\"“”«»„]")
# The marks that end a quotation, by the mark that opens it.
CLOSING = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«"}
WINDOW = 6
MEMORY = 200_000


def edits_allowed(length: int) -> int:
    """How many edits may separate a misspelling from a term of ``length`` letters."""
    return 0 if length < 4 else 1 if length < 7 else 2


class FuzzyLexicon:
    """A trie of terms intersected with the Levenshtein automata of their spellings.

    A state holds the trie nodes that the letters so far can reach with the
    fewest edits each.  Two swapped letters are one edit; between them, a state
    holds the node behind both and the letter still due.  States are built when
    a word first leads there.
    """

    def __init__(self, terms: Sequence[str], allowed: Callable[[int], int] = edits_allowed):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.allowed = [allowed(len(t)) for t in terms]
        self.max_edits = max(self.allowed, default=0)
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = number
        self.letters = set("".join(terms))
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.reached: list[dict] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict) -> int:
        waiting = [at for at in reached if isinstance(at, int)]
        while waiting:  # a term's letter may be missing from the word
            node = waiting.pop()
            edits = reached[node] + 1
            for child in self.children[node].values() if edits <= self.max_edits else ():
                if edits < reached.get(child, self.max_edits + 1):
                    reached[child] = edits
                    waiting.append(child)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.steps.append({})
            self.reached.append(reached)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int | tuple[int, str], int] = {}
        for node, edits in self.reached[state].items():
            if isinstance(node, tuple):
                moves = [(node[0], edits)] if node[1] == letter else []
            else:
                moves = [(child, edits + (letter != own)) for own, child in self.children[node].items()]
                moves.append((node, edits + 1))
                for own, child in self.children[node].items():
                    if letter != own and letter in self.children[child]:
                        moves.append(((self.children[child][letter], own), edits + 1))
            for to, cost in moves:
                if cost <= self.max_edits and cost < after.get(to, self.max_edits + 1):
                    after[to] = cost
        self.steps[state][letter] = out = self._state(after)
        return out

    def match(self, word: str) -> tuple[int, int] | None:
        """The nearest term's number and its edits, or None."""
        if len(self.steps) > MEMORY:
            self._forget()
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not self.reached[state]:
                return None
        found = [
            (edits, self.term[node])
            for node, edits in self.reached[state].items()
            if isinstance(node, int) and self.term[node] is not None and edits <= self.allowed[self.term[node]]
        ]
        if not found:
            return None
        edits, term = min(found)
        return term, edits


class Hits(dict):
    """What each word as written matches; forgets everything when it holds too many.

    ``ordinary`` words are none, however close they are to a term.
    """

    def __init__(self, lexicon: FuzzyLexicon, ordinary: frozenset[str] = frozenset()):
        self.lexicon, self.ordinary = lexicon, ordinary

    def __missing__(self, word: str) -> tuple[int, int] | None:
        if len(self) > MEMORY:
            self.clear()
        bare = word.strip(EDGES)
        self[word] = found = None if bare in self.ordinary else self.lexicon.match(bare)
        return found


def quotations(words: list[str]) -> list[bool]:
    """Which words stand between a pair of quotation marks.

    A straight mark opens before a word and closes after one; a mark without
    its partner counts for nothing.
    """
    quoted = [False] * len(words)
    begin, due = 0, ""
    for at, word in enumerate(words):
        for mark in QUOTES.finditer(word):
            before, after = word[: mark.start()].strip(EDGES), word[mark.end() :].strip(EDGES)
            if due and mark[0] in due and (mark[0] != '"' or before or not after):
                quoted[begin : at + 1] = [True] * (at + 1 - begin)
                due = ""
            elif mark[0] in CLOSING and not before and (after or mark[0] != '"'):
                begin, due = at, CLOSING[mark[0]]
    return quoted


def around(words: list[str], at: int) -> list[str]:
    """The words near one place, without the marks at their edges."""
    return [w.strip(EDGES) for w in words[max(at - WINDOW, 0) : at] + words[at + 1 : at + 1 + WINDOW]]


@dataclass(frozen=True)
class ToxicityModel:
    """``reporting`` words mark a hit near them as quoted; ``ordinary`` words are no misspellings."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    ordinary: frozenset[str] = frozenset()
    reporting: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = ()

    def hits(self) -> Hits:
        return Hits(FuzzyLexicon(self.terms), self.ordinary)

    def features_of(self, text: str | None, hits: Hits) -> list[float]:
        """Direct and quoted hits, exact and misspelt, by term weight; distinct terms; density."""
        words = (text or "").lower().split()
        sums, terms = [0.0] * 4, set()
        found = [i for i, w in enumerate(words) if hits[w] is not None]
        marked = quotations(words) if found else []
        for at in found:
            term, edits = hits[words[at]]
            quoted = marked[at] or not self.reporting.isdisjoint(around(words, at))
            sums[2 * quoted + (edits > 0)] += self.weights[term]
            if not quoted and not edits:
                terms.add(term)
        direct = sums[0] + sums[1]
        return [*map(math.log1p, sums), math.log1p(len(terms)), math.log1p(100 * direct / max(len(words), 1))]

    def features(self, text: Column) -> Column:
        @F.pandas_udf("array<double>")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hits = self.hits()
            for texts in batches:
                yield pd.Series([self.features_of(t, hits) for t in texts])

        return of(text)

    def neighbours(self, text: Column) -> Column:
        """The different words around the hits of a text that stand in no quotation marks."""

        @F.pandas_udf("array<string>")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hits = self.hits()
            for texts in batches:
                split = [(t or "").lower().split() for t in texts]
                yield pd.Series([sorted({n for i, w in enumerate(words) if hits[w] for n in around(words, i)}) for words in split])

        return of(text)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a NULL text scores as an empty one."""
        fitted = np.array(self.coefficients)

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hits = self.hits()
            for texts in batches:
                rows = np.array([[1.0, *self.features_of(t, hits)] for t in texts]).reshape(len(texts), len(fitted))
                yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ fitted, -500, 500))))

        return of(text)


def logistic_regression(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients, the intercept first, by Newton's method."""
    x = np.c_[np.ones(len(rows)), rows]
    penalty = np.diag([1e-6, *[ridge] * rows.shape[1]])
    fitted = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -500, 500)))
        slope = x.T @ (labels - p) - penalty @ fitted
        fitted += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return fitted


def labelled_texts(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic", max_rows: int = 9000
) -> DataFrame:
    """``docs`` with their labels, at most ``max_rows`` of each label, picked by a hash of the id.

    Ids are picked before any text is read, so the ids to look up stay few and
    texts are not shuffled.  Labels other than 0 and 1 are left out.
    """
    order = [F.xxhash64(id_column), F.col(id_column)]
    clean, toxic = (labels.select(id_column, label).filter(F.col(label) == v).orderBy(*order).limit(max_rows) for v in (0, 1))
    return docs.join(F.broadcast(checkpointed(clean.unionByName(toxic))), id_column)


def text_counts(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic"
) -> dict[int, int]:
    """How many different texts of ``docs`` each label has.  Texts are hashed before the join, so they are not shuffled."""
    hashes = docs.filter(F.col(text).isNotNull()).select(id_column, F.xxhash64(text).alias("pick"))
    return _count_texts(hashes.join(labels.select(id_column, F.col(label).cast("int").alias("label")), id_column))


def _count_texts(rows: DataFrame) -> dict[int, int]:
    found = rows.filter(F.col("label").isin(0, 1)).groupBy("label").agg(F.count_distinct("pick").alias("texts"))
    return {r["label"]: r["texts"] for r in found.collect()}


def learn(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 6000,
    min_texts: int = 3,
    population: dict[int, int] | None = None,
) -> ToxicityModel:
    """Lexicon and coefficients from at most ``max_rows`` texts of each label, picked by hash.

    A repeated text counts once per label.  Rows without a text or with a label other than 0 and 1 are left out.
    Without toxic examples every text scores near 0, and so it does without labels.

    The lexicon holds every word of ``min_texts`` toxic texts, and half a percent of all, that is far rarer in clean ones.

    The intercept is set for the share of toxic texts in ``population``, the
    number of texts of each label, whatever their share in the sample.  It is
    needed if ``labelled`` is itself a sample; by default ``labelled`` is counted.
    """
    rows = (
        labelled.select(F.col(text).alias("body"), F.col(label).cast("int").alias("label"))
        .filter(F.col("body").isNotNull() & F.col("label").isin(0, 1))
        .withColumn("pick", F.xxhash64("body"))
    )
    # Hashes are spread evenly, so a threshold leaves little more than ``max_rows`` texts to sort.
    shares = F.lit(0.0)
    available = _count_texts(rows)
    for value, texts in available.items():
        shares = F.when(F.col("label") == value, 1.5 * max_rows / texts).otherwise(shares)
    sample = checkpointed(
        rows.filter(F.col("pick") / 2.0**64 + 0.5 <= shares)
        .dropDuplicates(["label", "pick"])
        .withColumn("at", F.row_number().over(W.partitionBy("label").orderBy("pick")))
        .filter(F.col("at") <= max_rows)
        .select("body", "label")
    )
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = F.array_distinct(F.transform(F.split(F.lower("body"), r"\s+"), lambda w: F.btrim(w, F.lit(EDGES))))
    rate = lambda n, total: (n + 0.5) / (total + 1)
    weight = F.log(rate(F.col("toxic"), toxic) / rate(F.col("clean"), clean))
    counted = checkpointed(
        sample.select("label", F.explode(words).alias("word"))
        .filter(F.length("word") > 2)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .withColumn("weight", weight)
    )
    telling = (F.col("toxic") >= min_texts) & (F.col("toxic") >= 0.005 * toxic) & (F.col("weight") > 2)
    lexicon = counted.filter(telling).orderBy(F.desc(F.col("weight") * F.col("toxic")), "word").collect()
    draft = ToxicityModel(tuple(r["word"] for r in lexicon), tuple(r["weight"] for r in lexicon))

    # Words of several clean texts that only look like a term.
    @F.pandas_udf("boolean")
    def resembles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = draft.hits()
        for spelled in batches:
            yield spelled.map(lambda w: hits[w] is not None and hits[w][1] > 0)

    usual = counted.filter((F.col("clean") >= min_texts) & (F.col("weight") < 0)).filter(resembles("word")).select("word").collect()
    draft = replace(draft, ordinary=frozenset(r["word"] for r in usual))
    # Of the texts with a term, those that are clean mostly report it; their words around it tell.
    near = checkpointed(sample.select("label", draft.neighbours(F.col("body")).alias("near")).filter(F.size("near") > 0))
    with_hits = {r["label"]: r["count"] for r in near.groupBy("label").count().collect()}
    contrast = F.log(rate(F.col("clean"), with_hits.get(0, 0)) / rate(F.col("toxic"), with_hits.get(1, 0)))
    reporting = (
        near.select("label", F.explode("near").alias("word"))
        .filter(F.length("word") > 2)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter((F.col("clean") >= 2 * min_texts) & (contrast > 2))
        .select("word")
        .collect()
    )
    draft = replace(draft, reporting=frozenset(r["word"] for r in reporting))

    seen = sample.select("label", draft.features(F.col("body")).alias("features")).collect()
    if not seen:
        return replace(draft, coefficients=(math.log(1e-4), *[0.0] * 6))
    rows = np.array([r["features"] for r in seen])
    fitted = logistic_regression(rows, np.array([r["label"] for r in seen]))
    if toxic and clean:
        population = population or available
        fitted[0] += math.log(population[1] / population[0]) - math.log(toxic / clean)
    return replace(draft, coefficients=tuple(fitted.tolist()))

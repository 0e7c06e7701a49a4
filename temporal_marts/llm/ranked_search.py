"""Ranked lexical search over an index cut into strata of equally long documents.

A document's score depends on its length only through a normaliser ``m``.
Documents of equal ``m`` form a stratum, held in blocks of bounded size.  Within
a block, a term's postings are grouped by how often the term occurs: all
documents of a group gain the same, so its impact is computed once.

The largest impact of each query term bounds every score in a block.  The block
with the highest bound is read first for each query; its k-th best score is a
floor, and blocks bounded below the floor are never scored.  The result is exact.

Queries are answered in groups, so their terms always fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed, stored_tables

# Letters, digits and everything beyond ASCII make up terms; A to Z become lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
COUNTED = "document long, n long, term binary, times binary"
BLOCK = "block long, m long, documents binary, term binary, times binary, size binary, place binary"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """The terms of some queries: ``term`` and ``times`` hold query after query, each from its entry in ``start``."""

    numbers: dict[bytes, int]
    start: np.ndarray
    term: np.ndarray
    times: np.ndarray
    weights: np.ndarray | None = None

    @staticmethod
    def of(texts: list[bytes]) -> Queries:
        numbers: dict[bytes, int] = {}
        found = [np.unique([numbers.setdefault(t, len(numbers)) for t in terms_of(x)], return_counts=True) for x in texts]
        start = np.cumsum([0, *(len(term) for term, _ in found)])
        none = np.empty(0, np.int64)
        return Queries(numbers, start, np.concatenate([none, *(t for t, _ in found)]).astype(np.int64), np.concatenate([none, *(c for _, c in found)]))

    def bounds(self, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The most that a document of a block can score for each query."""
        most = np.zeros(len(self.numbers), np.int64)
        np.maximum.at(most, term, impact)
        return np.diff(np.r_[0, np.cumsum(most[self.term] * self.times)][self.start])


def _counted(numbers: dict[bytes, int]):
    """Each document's number of terms, and how often it has each query term."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for document, body in batch.itertuples(index=False):
                words = terms_of(body)
                asked = np.array([numbers[w] for w in words if w in numbers], np.int32)
                term, times = np.unique(asked, return_counts=True)
                out.append((document, len(words), term.tobytes(), times.astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["document", "n", "term", "times"])

    return run


def _packed(block: int, m: int, rows: list[tuple[int, bytes, bytes]]) -> tuple:
    """One block: groups of equal term and frequency, and the places of each group's documents."""
    terms = [np.frombuffer(term, np.int32) for _, term, _ in rows]
    term, times = np.concatenate(terms), np.concatenate([np.frombuffer(t, np.int32) for _, _, t in rows])
    place = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) for t in terms])
    order = np.lexsort((times, term))
    term, times, place = term[order], times[order], place[order]
    heads = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(times) != 0)])
    size = np.diff(np.r_[heads, len(term)]).astype(np.int32)
    documents = np.array([document for document, _, _ in rows], np.int64)
    return (block, m, *(x.tobytes() for x in (documents, term[heads], times[heads], size, place)))


def _strata(block_size: int):
    """Packs documents, sorted by ``m``, into blocks of one ``m`` each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in BLOCK.split(", ")]
        block, stratum, rows = TaskContext.get().partitionId() << 32, None, []
        for batch in batches:
            out = []
            for m, *row in batch.itertuples(index=False):
                if rows and (m != stratum or len(rows) == block_size):
                    out.append(_packed(block, stratum, rows))
                    block, rows = block + 1, []
                stratum = m
                rows.append(row)
            yield pd.DataFrame(out, columns=columns)
        if rows:
            yield pd.DataFrame([_packed(block, stratum, rows)], columns=columns)

    return run


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        term = np.concatenate([np.empty(0, np.int32), *(np.frombuffer(t, np.int32) for t in batch["term"])])
        size = np.concatenate([np.empty(0, np.int32), *(np.frombuffer(s, np.int32) for s in batch["size"])])
        held = np.bincount(term, size)
        yield pd.DataFrame({"term": np.flatnonzero(held), "documents": held[held > 0].astype(np.int64)})


def _impacts(row, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The term of each group in a block, and what it adds to a score."""
    term, times = np.frombuffer(row.term, np.int32), np.frombuffer(row.times, np.int32).astype(np.int64)
    return term, weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * row.m))


def _bounded(queries: Queries):
    """The upper bound of every block for each query that it can serve."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                bounds = queries.bounds(*_impacts(row, queries.weights))
                query = np.flatnonzero(bounds)
                yield pd.DataFrame({"query": query, "block": row.block, "bound": bounds[query]})

    return run


def best_in_block(row, queries: Queries, floors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best documents of a block for every query whose bound reaches its floor."""
    term, impact = _impacts(row, queries.weights)
    bounds = queries.bounds(term, impact)
    documents, place, size = (np.frombuffer(x, t) for x, t in ((row.documents, np.int64), (row.place, np.int32), (row.size, np.int32)))
    gain = np.repeat(impact, size)
    ends = np.r_[0, np.cumsum(np.bincount(term, size, len(queries.numbers)).astype(np.int64))]
    for query in np.flatnonzero((bounds > 0) & (bounds >= floors)):
        scores = np.zeros(len(documents), np.int64)
        own = slice(queries.start[query], queries.start[query + 1])
        for t, times in zip(queries.term[own], queries.times[own]):
            hits = slice(ends[t], ends[t + 1])
            scores[place[hits]] += times * gain[hits]
        found = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k] if len(scores) > k else 1, floors[query], 1))
        found = found[np.lexsort((documents[found], -scores[found]))][:k]
        if len(found) == k:
            floors[query] = max(floors[query], scores[found[-1]])
        yield pd.DataFrame({"query": query, "document": documents[found], "score": scores[found]})


def _search(queries: Queries, floors: np.ndarray, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = floors.copy()
        for batch in batches:
            found = [x for row in batch.itertuples(index=False) for x in best_in_block(row, queries, reached, k)]
            if found:
                yield pd.concat(found)

    return run


def _answers(docs: DataFrame, texts: list[bytes], k: int, block_size: int) -> DataFrame:
    """``query``, its place in ``texts``, with ``rank``, ``document`` and ``score``."""
    queries = Queries.of(texts)
    order = W.partitionBy("query").orderBy(F.desc("score"), "document")
    found_columns = "query long, document long, score long"
    with stored_tables(docs.sparkSession) as store:
        counted = store(docs.mapInPandas(_counted(queries.numbers), COUNTED), "documents")
        n, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        m = F.expr(f"25 + (75 * n * {n}L) div {total}L")
        holding = counted.filter(F.octet_length("term") > 0).select(m.alias("m"), "document", "term", "times")
        ranges = holding.repartitionByRange("m", F.xxhash64("document")).sortWithinPartitions("m")
        index = store(ranges.mapInPandas(_strata(block_size), BLOCK), "index")
        held = index.select("term", "size").mapInPandas(_document_counts, "term int, documents long")
        # One row a query term.
        weights = np.zeros(len(queries.numbers), np.int64)
        for term, documents in held.groupBy("term").agg(F.sum("documents")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * documents + 1)))
        queries = replace(queries, weights=weights)
        bounded = index.select("block", "m", "term", "times").mapInPandas(_bounded(queries), "query long, block long, bound long")
        first = bounded.groupBy("query").agg(F.max_by("block", F.struct("bound", "block")).alias("block"))
        # One floor a query.
        floors = np.zeros(len(texts), np.int64)
        opened = index.join(F.broadcast(first.select("block").distinct()), "block", "left_semi")
        seen = opened.mapInPandas(_search(queries, floors, k), found_columns).withColumn("rank", F.row_number().over(order))
        for query, score in seen.filter(F.col("rank") == k).select("query", "score").collect():
            floors[query] = score
        found = index.mapInPandas(_search(queries, floors, k), found_columns)
        return checkpointed(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    query_group: int = 5000,
    block_size: int = 16384,
) -> DataFrame:
    """``query_id``, ``rank``, ``id_column`` and ``score``: the ``k`` best documents for each query.

    A score sums, over the query's terms with repeats, the term's weight times
    a gain that grows with its frequency in the document and falls with the
    document's length.  Documents that score 0 are not listed; equal scores go
    by ascending id.  Terms are runs of letters and digits, A to Z in lower case.

    A NULL or empty text has no terms.  Documents without an id are left out;
    a repeated row is a document of its own.  Every row of ``queries`` with a
    text is answered, repeated ones once.
    """
    source = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("document"), F.coalesce(text, F.lit("")).cast("binary").alias("body")
    )
    asked = checkpointed(
        queries.filter(F.col(query_text).isNotNull()).select(F.col(query_id).alias("id"), F.col(query_text).cast("binary").alias("body")).distinct()
    )
    groups = max(math.ceil(asked.count() / query_group), 1)
    answers = []
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("id", "body"), F.lit(groups)) == group).collect()
        names = docs.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"query long, id {asked.schema['id'].dataType.simpleString()}")
        found = _answers(source, [bytes(r["body"]) for r in rows], k, block_size)
        answers.append(found.join(F.broadcast(names), "query"))
    out = answers[0]
    for more in answers[1:]:
        out = out.union(more)
    return out.select(F.col("id").alias(query_id), "rank", F.col("document").alias(id_column), "score")

"""Exact top-k search by inner product with a vector-approximation file.

Vectors are turned into whole numbers and every component into a one-byte
cell.  A scan over the cells alone bounds each inner product from below and
above.  A vector stays in the race if its upper bound reaches the k-th best
lower bound; only those are read in full, which makes the result exact.

Equal vectors share one entry that lists their smallest ids, so a very common
vector costs as much as any other.  Queries meet the approximation file in
blocks of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed

CELLS = 256
# Components beyond this count as this large, so that every score can be summed exactly.
LARGEST = 1e15


def whole_vectors(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component times ``scale`` and rounded down.

    Leaves out rows without an id, a vector or a finite value in each component.
    Components beyond plus or minus ``LARGEST`` count as that.
    A repeated id keeps the smallest of its vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.filter(F.col(id_column).isNotNull() & finite & (F.size(vector) > 0))
        .select(
            F.col(id_column).cast("long").alias("id"),
            F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * scale)).alias("vector"),
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``ids`` and ``matrix`` of blocks of up to ``rows`` vectors; their number follows the number of vectors alone."""
    return vectors.coalesce(max(math.ceil(vectors.count() / rows), 1)).mapInPandas(_blocks(rows), "ids binary, matrix binary")


def _blocks(rows: int):
    """Packs the rows of a partition into blocks: ids and one matrix of components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = [], []

        def packed() -> pd.DataFrame:
            matrix = np.array(vectors, np.float64)
            return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "matrix": [matrix.tobytes()]})

        for batch in batches:
            for key, values in zip(batch["id"], batch["vector"]):
                if vectors and (len(vectors) == rows or len(vectors[0]) != len(values)):
                    yield packed()
                    ids, vectors = [], []
                ids.append(key)
                vectors.append(values)
        if vectors:
            yield packed()

    return run


def approximate(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-byte cells of each component, with the lowest value and the width of a column's cells."""
    low = matrix.min(axis=0)
    width = np.ceil((matrix.max(axis=0) - low + 1) / CELLS)
    return ((matrix - low) // width).astype(np.uint8), low, width


def _approximation_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, matrix in zip(batch["ids"], batch["matrix"]):
            cells, low, width = approximate(np.frombuffer(matrix).reshape(len(ids) // 8, -1))
            yield pd.DataFrame({"ids": [ids], "cells": [cells.tobytes()], "low": [low.tobytes()], "width": [width.tobytes()]})


def bounds(
    queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of all inner products, how far above the upper ones lie, and the room for rounding."""
    least = queries @ (cells * width + low).T
    spread = queries * (width - 1)
    least += np.minimum(spread, 0).sum(axis=1)[:, None]
    room = np.abs(queries).sum(axis=1) * (np.abs(low).max() + CELLS * width.max()) * 2.0**-48
    return least, np.abs(spread).sum(axis=1), room


def _race(k: int):
    """Candidates of each query whose upper bound reaches the k-th lower bound within a block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                queries = np.frombuffer(row.matrix).reshape(len(row.query_ids) // 8, -1)
                cells = np.frombuffer(row.cells, np.uint8).reshape(len(row.ids) // 8, -1)
                if queries.shape[1] != cells.shape[1]:
                    continue
                least, above, room = bounds(queries, cells, np.frombuffer(row.low), np.frombuffer(row.width))
                enough = np.full(len(queries), -np.inf)
                if len(cells) > k:
                    enough = np.partition(least, -k, axis=1)[:, -k]
                query, at = np.nonzero(least + (above + 2 * room)[:, None] >= enough[:, None])
                found = least[query, at]
                yield pd.DataFrame(
                    {
                        "query_id": np.frombuffer(row.query_ids, np.int64)[query],
                        "first": np.frombuffer(row.ids, np.int64)[at],
                        "least": found - room[query],
                        "most": found + (above + room)[query],
                    }
                )

    return run


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    query_block: int = 512,
    block: int = 4096,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` best vectors for each query.

    The score is the inner product of the vectors after ``scale``; ties go to
    the smaller id.  Scores too large for 64 bits are ranked exactly and
    returned as the nearest number that fits.  A query never finds its own id.  Vectors that are NULL,
    empty, or hold NULL or non-finite components take no part on either side,
    and vectors only meet vectors of their own length.
    """
    asked = checkpointed(whole_vectors(queries, id_column, vector, scale))
    smallest = W.partitionBy("vector").orderBy("id")
    # One more than k, since a query leaves itself out.
    entries = checkpointed(
        whole_vectors(vectors, id_column, vector, scale)
        .withColumn("at", F.row_number().over(smallest))
        .filter(F.col("at") <= k + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("first"), F.collect_list("id").alias("ids"))
    )
    file = (
        in_blocks(entries.select(F.col("first").alias("id"), "vector"), block)
        .mapInPandas(_approximation_file, "ids binary, cells binary, low binary, width binary")
    )
    blocks = in_blocks(asked, query_block).withColumnRenamed("ids", "query_ids")
    # The stated queries against all rows, a block of each at a time.
    race = checkpointed(
        file.crossJoin(blocks).mapInPandas(_race(k + 1), "query_id long, first long, least double, most double")
    )
    best = W.partitionBy("query_id").orderBy(F.desc("least"))
    enough = (
        race.select("query_id", "least", F.row_number().over(best).alias("at"))
        .filter(F.col("at") <= k + 1)
        .groupBy("query_id")
        .agg(F.min("least").alias("enough"), F.count("*").alias("n"))
    )
    survivors = race.join(enough, "query_id").filter((F.col("n") <= k) | (F.col("most") >= F.col("enough")))
    wide = lambda x: x.cast("decimal(38,0)")
    products = F.zip_with("asked", "vector", lambda x, y: wide(x.cast("decimal(19,0)") * y.cast("decimal(19,0)")))
    exact = F.aggregate(products, wide(F.lit(0)), lambda total, x: wide(total + x))
    fitting = F.greatest(F.least("score", wide(F.lit(2**63 - 1))), wide(F.lit(-(2**63)))).cast("long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        survivors.select("query_id", "first")
        .join(entries, "first")
        .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
        .select(
            "query_id",
            F.explode("ids").alias("vec_id"),
            exact.alias("score"),
        )
        .filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", fitting.alias("score"))
    )

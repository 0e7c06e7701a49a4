"""Sharding: cut ordered groups into shards of nearly equal size.

Groups of equal texts stay together.  They are ordered by the hash of their
text and gathered into units, the smallest pieces a cut may separate.  The
number of units is fixed, so their sizes fit on Spark's driver at any scale.
There the smallest feasible shard capacity is found by binary search; each
capacity is checked by filling shards greedily in order.  Units larger than an
equal share come first in the order and take a shard each, so that one very
common text does not leave the other shards uneven.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed


def cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of the shards over ``sizes``, so that the largest shard is as small as possible.

    Within that capacity each cut lies as near to an equal share of the rest as
    the shards after it allow.
    """
    ends = [0, *accumulate(sizes)]

    def fill(capacity: int) -> int:
        at, used = 0, 0
        while at < len(sizes):
            at, used = bisect_right(ends, ends[at] + capacity) - 1, used + 1
        return used

    low, high = max([*sizes, -(-ends[-1] // shards)], default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(middle) <= shards:
            high = middle
        else:
            low = middle + 1
    # The earliest start from which the rest fits into 0, 1, 2, ... shards.
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    out, at = [], 0
    for rest in range(shards - 1, -1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / (rest + 1)
        near = bisect_left(ends, share)
        if near > at and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        at = max(earliest[rest], min(near, bisect_right(ends, ends[at] + low) - 1))
        out.append(at)
    return out


def assign(units: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit, given the unit's size."""
    out: dict[int, int] = {}
    left, rest = sum(units.values()), shards
    for unit in sorted(units, key=lambda u: (-units[u], u)):
        if rest <= 1 or units[unit] * rest <= left:
            break
        out[unit] = shards - rest
        left, rest = left - units[unit], rest - 1
    ordered = [u for u in sorted(units) if u not in out]
    start = 0
    for shard, end in enumerate(cuts([units[u] for u in ordered], rest), shards - rest):
        out |= dict.fromkeys(ordered[start:end], shard)
        start = end
    return out


def shard(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text: str = "text",
    overhead: int = 16,
    units: int = 1 << 14,
    parts: int = 32,
) -> DataFrame:
    """One row per document: ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is the UTF-8 length of its text plus ``overhead``; a NULL
    text has length 0 and the checksum of an empty text.  Slots number the
    documents of a shard from 0 without gaps.  Each unit is numbered in
    ``parts`` pieces, so no task numbers a whole shard or a very common text.
    Repeated rows and rows without an id get slots of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col(id_column).alias("document"),
            (F.octet_length(body) + overhead).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(body), F.lit(units)).cast("int").alias("unit"),
            F.pmod(F.xxhash64(F.col(id_column)), F.lit(parts)).cast("int").alias("part"),
        )
    )
    pieces = rows.groupBy("unit", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    # At most ``units`` rows.
    sizes = {r["unit"]: r["bytes"] for r in pieces.groupBy("unit").agg(F.sum("bytes").alias("bytes")).collect()}
    chosen = rows.sparkSession.createDataFrame(list(assign(sizes, shards).items()), "unit int, shard int")
    # At most ``units * parts`` rows, numbered by shard.
    before = W.partitionBy("shard").orderBy("unit", "part").rowsBetween(W.unboundedPreceding, -1)
    offsets = pieces.join(chosen, "unit").select(
        "unit", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = W.partitionBy("unit", "part").orderBy("document", "text_crc32")
    return (
        rows.withColumn("at", F.row_number().over(within) - 1)
        .join(offsets, ["unit", "part"])
        .select(
            F.col("document").alias(id_column),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("at")).alias("slot"),
        )
    )

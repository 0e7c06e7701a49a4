"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent up to and
including it, divided by the source's target.  Sorted by that time, the
queues interleave in proportion to their targets; the mix takes documents in
this order until the total budget is spent.  A source whose target exceeds
its size is sent again from the start, ``max_repeats`` times at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import nextafter

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed, word_count


def targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: int) -> dict[str | None, float]:
    """Target of each source: its share of all words by weight, ``max_repeats`` times its size at most.

    Sources in code point order, NULL last, take ``weights`` in turn.  What a
    capped source leaves goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > max_repeats * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: float(max_repeats * sizes[s]) for s in over}
        left, free = left - sum(out[s] for s in over), free - over
    return out


def queue(
    docs: DataFrame,
    weights: Sequence[float],
    max_repeats: int,
    id_column: str,
    text: str,
    source: str,
    buckets: int,
) -> DataFrame:
    """Documents with ``sent``, the words their source has sent once they are through.

    The running total adds up buckets of the shuffled order first, so one task
    handles one bucket of a source at a time, never a whole source.
    """
    rows = checkpointed(
        docs.select(
            F.col(id_column).alias("document"),
            F.isnull(source).alias("no_source"),
            F.coalesce(F.col(source), F.lit("")).alias("source_name"),
            word_count(F.col(text)).alias("size"),
            F.xxhash64(F.col(id_column), F.lit("mix")).alias("shuffled"),
        ).withColumn("bucket", F.pmod("shuffled", F.lit(buckets)).cast("int"))
    )
    name = ["no_source", "source_name"]
    totals = rows.groupBy(*name, "bucket").agg(F.sum("size").alias("words"))
    # The sources of a mix are few; one row for each comes to the driver.
    sizes = {None if r[0] else r[1]: r[2] for r in totals.groupBy(*name).agg(F.sum("words")).collect()}
    wanted = rows.sparkSession.createDataFrame(
        [(s is None, s or "", sizes[s], t) for s, t in targets(sizes, weights, max_repeats).items()],
        "no_source boolean, source_name string, source_size long, target double",
    )
    before = W.partitionBy(*name).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0))).join(wanted, name)
    inside = W.partitionBy(*name, "bucket").orderBy("shuffled", "document", "size").rowsBetween(W.unboundedPreceding, 0)
    return (
        rows.withColumn("inside", F.sum("size").over(inside))
        .join(offsets, [*name, "bucket"])
        .select("document", "size", "source_size", "target", (F.col("offset") + F.col("inside")).alias("sent"))
    )


def finish_times(max_repeats: int) -> Column:
    """Virtual finish times of a document's repeats, in order; NULL where the source has no words."""
    return F.expr(f"transform(sequence(0, {max_repeats - 1}), r -> try_divide(r * source_size + sent, target))")


def cut_time(queued: DataFrame, max_repeats: int, slots: int = 1 << 14) -> float:
    """The latest finish time at which the mix still fits into the total budget.

    Time is cut into ``slots`` per round of the targets.  Their totals show in
    which slot the budget ends; only that slot is sorted.
    """
    sent = (
        queued.filter("size > 0")
        .select("size", F.explode(finish_times(max_repeats)).alias("finish"))
        .withColumn("slot", F.least(F.floor(F.col("finish") * slots), F.lit(4 * slots)))
    )
    # At most ``4 * slots + 1`` rows.
    budget, start, end = queued.agg(F.sum("size")).first()[0] or 0, 0, None
    for slot, words in sorted(map(tuple, sent.groupBy("slot").agg(F.sum("size")).collect())):
        if start + words > budget:
            end = slot
            break
        start += words
    if end is None:
        return float("inf")
    running = F.sum("size").over(W.partitionBy("slot").orderBy("finish"))
    last = sent.filter(F.col("slot") == end).withColumn("running", running)
    fits = last.filter(F.col("running") <= budget - start).agg(F.max("finish")).first()[0]
    return nextafter(end / slots, 0) if fits is None else fits


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    buckets: int = 1024,
) -> DataFrame:
    """One row per document: ``size`` in words, ``source_size``, ``target`` and its ``finishes`` in the mix.

    ``finishes`` has one virtual time for each time the mix takes the document.
    The shuffle follows a hash of the id, so reruns give the same mix.  A NULL
    text has size 0, and a document without words is never taken.  NULL is a
    source like any other.  Repeated rows count as separate documents.
    """
    queued = checkpointed(queue(docs, weights, max_repeats, id_column, text, source, buckets))
    end = cut_time(queued, max_repeats)
    taken = F.filter(finish_times(max_repeats), lambda t: (t <= end) & (F.col("size") > 0))
    return queued.select(
        F.col("document").alias(id_column), "size", "source_size", "target", F.coalesce(taken, F.array()).alias("finishes")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeats included, in the order of the mix.

    Repeated rows of one id are each taken as often as the first of them.
    """
    taken = mix(docs, id_column=id_column, **options).groupBy(F.col(id_column).alias("_taken")).agg(
        F.max("finishes").alias("_finishes")
    )
    return (
        docs.join(taken, F.col(id_column).eqNullSafe(F.col("_taken")))
        .select(*docs.columns, F.explode("_finishes").alias("_finish"))
        .repartitionByRange("_finish")
        .sortWithinPartitions("_finish")
        .drop("_finish")
    )

"""SimHash near-duplicates through a hierarchical index in Gray order.

A text's fingerprint takes each bit from the majority of its shingles' hashes.
Two fingerprints that differ in few bits agree on at least one of their blocks
of bits, so the masked blocks give the upper nodes of the index, which Spark
spreads over its tasks.  Below such a node the fingerprints are sorted by Gray
rank, which puts similar ones side by side, and gathered into groups, groups of
groups, and so on.  Each group keeps the bits that all its members share and
that its parent does not.  A search adds up the differing bits on the way down
and skips a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed
from temporal_marts.llm.components import connected_components

# Every eighth bit, so that a number holds eight counters of one byte.
_LANES = np.uint64(0x0101010101010101)
# Members of a group, and groups of a larger group.
FAN = 8


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit ``hashes``; 0 without any."""
    if not len(hashes):
        return 0
    edges = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, edges)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased word shingles of ``text``, repeats included.

    A text with fewer words has one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = max(len(words) - shingle + 1, 1)
    starts = [0, *(ends[: last - 1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)], np.uint64))


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def masks(distance: int, bits: int = 64) -> list[int]:
    """One mask for each of ``distance + 1`` blocks of bits.

    Numbers at most ``distance`` bits apart agree under at least one of them.
    """
    edges = np.linspace(0, bits, distance + 2).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _gray_rank(numbers: np.ndarray) -> np.ndarray:
    """Position of each number in the Gray code sequence."""
    rank = numbers.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct numbers in Gray order under levels of groups; members leave once they are found."""

    def __init__(self, members: np.ndarray):
        self.members = members[np.argsort(_gray_rank(members))]
        self.left = np.ones(len(members), bool)
        self.compared = 0
        """Members compared one by one so far; those of skipped groups are not."""
        ones = zeros = self.members
        size = self.left.astype(np.int64)
        # From the lowest groups up: bits set in all members, bits shared by all, members left.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FAN)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            size = np.add.reduceat(size, starts)
            self.levels.append((ones, ones | ~zeros, size))

    def remove(self, at: np.ndarray) -> None:
        self.left[at] = False
        for _, _, size in self.levels:
            at = at // FAN
            np.subtract.at(size, at, 1)

    def find(self, one: np.uint64, distance: int) -> np.ndarray:
        """Positions of the members left that differ from ``one`` in at most ``distance`` bits."""
        at, apart, above = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint64)
        for depth, (ones, shared, size) in enumerate(reversed(self.levels)):
            if depth:
                at, apart, above = self._below(at, apart, above, len(ones))
            apart = apart + np.bitwise_count((one ^ ones[at]) & shared[at] & ~above)
            near = (apart <= distance) & (size[at] > 0)
            at, apart, above = at[near], apart[near], shared[at[near]]
        if self.levels:
            at, apart, above = self._below(at, apart, above, len(self.members))
        near = self.left[at]
        at, apart, above = at[near], apart[near], above[near]
        self.compared += len(at)
        return at[apart + np.bitwise_count((one ^ self.members[at]) & ~above) <= distance]

    @staticmethod
    def _below(at: np.ndarray, apart: np.ndarray, above: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next lower positions, each with what its group has summed up and shares."""
        lower = (at[:, None] * FAN + np.arange(FAN)).ravel()
        inside = lower < end
        return lower[inside], np.repeat(apart, FAN)[inside], np.repeat(above, FAN)[inside]


def links_below(index: GrayIndex, distance: int) -> np.ndarray:
    """Links, one a row, that connect the members of one upper node exactly as all close pairs would.

    A member found once is not looked for again, so a cluster gives one link
    fewer than it has members instead of all its pairs.
    """
    links = [np.empty((0, 2), np.uint64)]
    for first in range(len(index.members)):
        if not index.left[first]:
            continue
        waiting = [np.array([first])]
        index.remove(waiting[0])
        while waiting:
            for one in index.members[waiting.pop()]:
                found = index.find(one, distance)
                if len(found):
                    index.remove(found)
                    waiting.append(found)
                    links.append(np.column_stack([np.full(len(found), one), index.members[found]]))
    return np.concatenate(links)


def link_nodes(distance: int):
    """For ``mapInPandas`` over rows sorted by ``node``: links between close fingerprints of a node."""

    def close(waiting: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(waiting)
        node, members = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1], True])
        several = np.flatnonzero(np.diff(starts) > 1)
        links = [links_below(GrayIndex(members[starts[i] : starts[i + 1]]), distance) for i in several]
        return pd.DataFrame(np.concatenate([np.empty((0, 2), np.uint64), *links]).view(np.int64), columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            # The last node of a batch may go on in the next one.
            last = int(np.searchsorted(batch["node"], batch["node"].iat[-1])) if len(batch) else 0
            waiting.append(batch[:last] if last else batch)
            if last:
                yield close(waiting)
                waiting = [batch[last:]]
        if waiting:
            yield close(waiting)

    return run


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all close pairs would."""
    entries = F.array(
        *(
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
            for i, mask in enumerate(masks(distance))
        )
    )
    return (
        prints.select("fingerprint", F.explode(entries).alias("node"))
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInPandas(link_nodes(distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: ``fingerprint`` as 16 hex digits and ``component_id``.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    the component is named by the smallest id reachable over links.  Texts that
    are NULL or have no words share the fingerprint 0 and link like any other.
    Repeated rows share their component.  A row without an id gets the
    component of its fingerprint, and never names one unless all ids in it are
    NULL.
    """
    prints = checkpointed(docs.select(F.col(id_column).alias("document"), fingerprints(F.col(text), shingle).alias("fingerprint")))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("document").alias("first")))
    groups = checkpointed(connected_components(near_links(first, distance)))
    names = (
        first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("component_id"))
    )
    named = groups.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    owners = first.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(owners, "fingerprint").select(
        F.col("document").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )

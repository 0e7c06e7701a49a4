"""Periodic runs: stretches of words that repeat themselves, as stuck generators and broken scrapers write.

The dictionary of basic factors names every stretch of 1, 2, 4, 8 ... words, so
that equal stretches have equal names; a name is made from the names of both
halves.  For each length, the next occurrence of a stretch proposes its distance
as a period.  Neighbouring places with one distance are one run: its first place
is the run's start, and its last, plus the period and the stretch, the end.

A distance counts at the shortest length that reaches it, which is where no
shorter period can hide.  Longer distances are left to longer stretches, so each
run is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1_000_000
RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(words: np.ndarray, min_length: int, min_repeats: int, longest: int | None = None) -> np.ndarray:
    """Start, length and period of every run, by start, then period.

    ``words`` are numbers below their count.  It may hold several texts of up to ``longest`` words
    in a row, if they share no number.
    """
    n, size = len(words), 1
    longest = n if longest is None else longest
    places, names = np.arange(n), words.astype(np.int64)
    found = [np.empty((0, 3), np.int64)]
    # Periods above half of ``size`` are sought, and they need room to repeat.
    while len(places) and min_repeats * size < 2 * longest:
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        again = names[1:] == names[:-1]
        start, distance = places[:-1][again], np.diff(places)[again]
        near = (distance <= size) & (2 * distance > size)
        start, distance = start[near], distance[near]
        order = np.argsort(start)
        start, distance = start[order], distance[order]
        if len(start):
            breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(distance) != 0)) + 1
            first, last = np.r_[0, breaks], np.r_[breaks, len(start)] - 1
            period = distance[first]
            length = start[last] - start[first] + period + size
            enough = length >= np.maximum(min_length, min_repeats * period)
            found.append(np.stack([start[first], length, period], axis=1)[enough])
        # Only what occurs again can be half of a longer stretch that does.
        repeated = np.r_[again, False] | np.r_[False, again]
        named = np.full(n + size, -1)
        named[places[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        places = np.flatnonzero((named[:n] >= 0) & (named[size:] >= 0))
        names = named[places] * (n + 1) + named[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _judged(texts: list[list[bytes]], min_length: int, min_repeats: int) -> Iterator[tuple]:
    lengths = np.array([len(words) for words in texts])
    ends = np.cumsum(lengths)
    begins = ends - lengths
    codes, known = pd.factorize(np.array([w for words in texts for w in words], object))
    # A word of another text is another word.
    owner = np.repeat(np.arange(len(texts)), lengths)
    runs = find_runs(owner * max(len(known), 1) + codes, min_length, min_repeats, int(lengths.max()))
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    bounds = np.searchsorted(runs[:, 0], np.r_[begins, len(codes)])
    for words, begin, end, a, b in zip(texts, begins, ends, bounds, bounds[1:]):
        own = [{"start": s - begin, "length": n, "period": p} for s, n, p in runs[a:b].tolist()] if a < b else []
        left = [w for w, keep in zip(words, kept[begin:end].tolist()) if keep] if own else words
        yield len(words), own, b" ".join(left).decode("utf-8", "replace")


def periodic_runs(text: Column, min_length: int = 6, min_repeats: int = 4) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed``, the words left when each run is cut to its first period.

    A run is a stretch of at least ``min_length`` words and ``min_repeats``
    periods that no neighbouring word extends; ``period`` is its smallest.
    Words are parted by ASCII white space, and ``start`` counts them from 0.
    A NULL or blank text has no words and no runs.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods are not found reliably")

    @F.pandas_udf(RUNS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting, held = [], [], 0
            for body in batch:
                words = (body or b"").split()
                waiting.append(words)
                held += len(words)
                if held > WORDS_AT_ONCE:
                    out += _judged(waiting, min_length, min_repeats)
                    waiting, held = [], 0
            if waiting:
                out += _judged(waiting, min_length, min_repeats)
            yield pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return of(text.cast("binary"))

"""Line deduplication, periodic runs and ranked search against brute force and SQL, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from temporal_marts.llm import jobs
from temporal_marts.llm.line_dedup import keep_bitmaps, without_common_lines
from temporal_marts.llm.periodic_runs import find_runs, periodic_runs
from temporal_marts.llm.ranked_search import Queries, ranked_search
from tests.compare import assert_same, duck

SCHEMA = "doc_id long, text string, `keep.me` string"


def lines_of(seed: int) -> list[tuple]:
    """Texts of few different lines, one of them in most texts, and odd rows."""
    pick = random.Random(seed)
    line = lambda: pick.choice(["Free to copy", " free TO copy\t", "", " ", "é É", "one", "two", f"own {pick.random()}"])
    texts = [(i, "\n".join(line() for _ in range(pick.randint(1, 12)))) for i in range(60)]
    texts += [(100, None), (101, ""), (None, "one\nlast"), (102, "\n".join(f"l{i}" for i in range(999)) + "\none\ntwo"), texts[0]]
    return [(*t, "clash") for t in texts]


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(spark, keep_first):
    made_up = lines_of(1)
    docs = spark.createDataFrame(made_up, SCHEMA).repartition(4)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    # A row without an id comes last; a repeated row is the same document.
    split = sorted({(i is None, i or 0, t or "") for i, t, _ in made_up})
    held = Counter(k for *_, t in split for k in {key(x) for x in t.split("\n")})
    seen, expected = set(), {}
    for nameless, i, t in split:
        kept = []
        for x in t.split("\n"):
            if not key(x) or held[key(x)] < 10 or (keep_first and key(x) not in seen):
                kept.append(x)
            seen.add(key(x))
        expected[None if nameless else i] = "\n".join(kept)
    found = without_common_lines(docs, min_documents=10, keep_first=keep_first)
    assert found.columns == docs.columns and found.count() == len(made_up)
    assert {r.doc_id: r.text or "" for r in found.collect()} == expected


def test_lines_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert keep_bitmaps(empty).count() == 0 and without_common_lines(empty).count() == 0


def brute_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    out = []
    repeats = lambda a, b, p: all(words[i] == words[i + p] for i in range(a, b - p))
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            long_enough = end - start >= max(min_length, min_repeats * period)
            if long_enough and not any(repeats(start, end, p) for p in range(1, period)):
                out.append((start, end - start, period))
            start = max(end - period, start) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    pick = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < pick.randint(0, 60):
            unit = pick.choices("abc", k=pick.randint(1, 7))
            words += (unit * 9)[: pick.randint(1, len(unit) * 6)]
        found = find_runs(np.array([ord(w) - 97 for w in words], np.int64), 6, 4)
        assert list(map(tuple, found.tolist())) == brute_runs(words, 6, 4)


def test_runs_stay_within_their_text(spark):
    texts = ["a a a a", "a a a a", "x " + "b c " * 4 + "b y", None, " \n", "B b B b B b B b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = [r.found for r in docs.orderBy("doc_id").select(periodic_runs(docs.text).alias("found")).collect()]
    assert [[tuple(run) for run in f.runs] for f in found] == [[], [], [(1, 9, 2)], [], [], [(0, 8, 2)]]
    assert [f.collapsed for f in found] == ["a a a a", "a a a a", "x b c y", "", "", "B b"]
    assert docs.limit(0).select(periodic_runs(docs.text)).count() == 0


def test_report_of_repetition(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in jobs.repetition(docs).collect()}
    assert found == {1: (2, 8, 7, 1, 7000), 2: (0, None, None, None, None)}


def test_search_reads_blocks_in_any_size_alike(spark):
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choices(["The", "of-and", "cat", "Dog's", "é", "7", "rare"], [9, 9, 5, 3, 2, 2, 0.2], k=n))
    docs = [(i, text(pick.randint(0, 30))) for i in range(300)] + [(400 + i, "cat rare") for i in range(30)]
    docs = spark.createDataFrame(docs + [(500, None), (None, "rare"), (501, "--")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rare cat, the cat"), (2, "É of"), (3, None), (4, "unseen"), (None, "dog")], "item_id long, text string")
    search = lambda **sizes: sorted(map(str, ranked_search(docs, items, k=7, **sizes).collect()))
    whole = search()
    assert len(whole) == 21 and whole == search(block_size=3) == search(query_group=1)
    assert ranked_search(docs.limit(0), items).count() == 0 and ranked_search(docs, items.limit(0)).count() == 0


def test_bounds_hold_for_every_query():
    queries = Queries.of([b"a b b", b"", b"c"])
    assert queries.bounds(np.array([0, 1, 1]), np.array([5, 2, 3])).tolist() == [11, 0, 0]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("report", [jobs.common_lines, jobs.benchmark_matches])
def test_reports_match_their_sql(spark, request, folder, report):
    tables = request.getfixturevalue(folder)
    assert_same(report(spark, tables), duck(tables), jobs.reference_sql(report.__name__))

"""Training-data operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from temporal_marts.llm import language_id, toxicity
from temporal_marts.llm.components import connected_components
from temporal_marts.llm.mixing import mix, targets
from temporal_marts.llm.pieces import load_vocabulary
from temporal_marts.llm.quality_rules import judge_quality, language_references
from temporal_marts.llm.sentencepiece_codec import Coder, border_states, decode, encode
from temporal_marts.llm.sharding import assign, cuts, shard
from temporal_marts.llm.simhash import GrayIndex, fingerprint, link_nodes, links_below, near_duplicates
from temporal_marts.llm.substring_dedup import drop_repeats
from temporal_marts.llm.url_filter import filter_urls
from temporal_marts.llm.vector_search import in_blocks, top_k

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def rows(seed: int = 1) -> list[tuple]:
    """Ordinary texts, near copies, a shared passage, and odd rows: NULLs, blanks, a repeated row."""
    pick = random.Random(seed)
    text = lambda n: " ".join(pick.choice("the of and a to in cat dog runs sees house tree old new big".split()) for _ in range(n))
    shared, long = text(70), text(3000)
    out = [(i, text(pick.randint(1, 200)), "en", f"s{i % 3}") for i in range(1, 25)]
    out += [(30, f"{text(20)} {shared} {text(20)}", "en", "s1"), (31, f"{text(9)} {shared}\n{text(5)}", "en", None)]
    out += [(40, long, "en", "s0"), (41, long, "en", "s0"), (42, long + " end", None, "s0")]
    out += [(50, None, "en", "s0"), (51, "", None, None), (52, " \n\t", "en", "s1"), (53, "12 34", "en", "s1"), (None, text(60), "en", "s2")]
    out += [out[0]]
    return [(*r, len(r[1] or ""), "clash") for r in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_automaton_finds_the_nearest_term():
    def edits(a: str, b: str) -> int:
        rows = [list(range(len(b) + 1))]
        for i, x in enumerate(a, 1):
            rows.append([i])
            for j, y in enumerate(b, 1):
                swapped = i > 1 and j > 1 and a[i - 2] == y != x == b[j - 2]
                steps = [rows[-2][j] + 1, rows[-1][-1] + 1, rows[-2][j - 1] + (x != y)]
                rows[-1].append(min([*steps, rows[-3][j - 2] + 1] if swapped else steps))
        return rows[-1][-1]

    pick = random.Random(2)
    word = lambda n: "".join(pick.choices("abcd", k=pick.randint(n, 7)))
    for most in (1, 2):
        terms = sorted({word(1) for _ in range(6)})
        lexicon = toxicity.FuzzyLexicon(terms, lambda length: most)
        for w in (word(0) for _ in range(300)):
            nearest, found = min(edits(w, t) for t in terms), lexicon.match(w)
            assert (found[1] if found else most + 1) == min(nearest, most + 1)


def test_misspellings_by_length():
    lexicon = toxicity.FuzzyLexicon(["gronkle", "scum", "oaf"])
    found = {w: lexicon.match(w) for w in ("gronkel", "gr0nkl3", "scvm", "scvn", "oat", "gr0nk13")}
    assert found == {"gronkel": (0, 1), "gr0nkl3": (0, 2), "scvm": (1, 1), "scvn": None, "oat": None, "gr0nk13": None}


def test_quotation_marks_pair_up():
    quoted = lambda text: [w for w, q in zip(text.split(), toxicity.quotations(text.split())) if q]
    assert quoted('he called them "stupid people" yesterday') == ['"stupid', 'people"']
    assert quoted('"hello" you stupid gronkle go "away"') == ['"hello"', '"away"']
    assert quoted("„du Gronkle“ sagte er, « toi » “and you” «") == ["„du", "Gronkle“", "«", "toi", "»", "“and", "you”"]
    assert quoted('a stray " or 5" long') == []


def test_toxicity_learns(spark, empty):
    made_up = [(f"what a gronkle {i}", 1) for i in range(30)] + [(f"what a fine day {i}", 0) for i in range(600)]
    made_up += [(f"in print {i}: somebody wrote gronkle", 0) for i in range(20)]
    model = toxicity.learn(spark.createDataFrame(made_up, "text string, toxic int"))
    assert "wrote" in model.reporting and "what" not in model.reporting
    asked = ["what a gronkel", "what a gr0nkl3", "in a word you are a gronkle", '"hello" you gronkle go "away"', "they wrote gronkle", "what a day", None]
    texts = spark.createDataFrame([(t,) for t in asked], "text string")
    found = [r[0] >= 0.5 for r in texts.select(model.score(texts.text)).collect()]
    assert found == [True, True, True, True, False, False, False]


def test_nothing_is_toxic_without_labels(spark):
    model = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    texts = spark.createDataFrame([("you gronkle",), (None,)], "text string")
    assert all(r[0] < 0.01 for r in texts.select(model.score(texts.text)).collect())


def test_toxicity_keeps_the_share_of_toxic_texts(spark):
    # Made up: one text in ten is toxic, and a few clean ones share their word.
    made_up = [(i, f"a gronkle {i}" if i % 10 == 0 or i % 90 == 1 else f"a fine day {i}", int(i % 10 == 0)) for i in range(1800)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, toxic int")
    labels, texts = docs.select("doc_id", "toxic"), docs.select("doc_id", "text")
    counts = toxicity.text_counts(texts, labels)
    assert counts == {0: 1620, 1: 180}
    whole = toxicity.learn(docs)
    sampled = toxicity.learn(toxicity.labelled_texts(texts, labels, max_rows=150), population=counts)
    capped = toxicity.learn(docs, max_rows=150)
    mean = lambda model: docs.select(model.score(docs.text).alias("score")).agg({"score": "avg"}).first()[0]
    assert mean(whole) == pytest.approx(0.1, abs=0.001)
    assert mean(sampled) == pytest.approx(0.1, abs=0.02) and mean(capped) == pytest.approx(0.1, abs=0.02)


def test_labelled_texts_are_bounded(spark):
    texts = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(60).selectExpr("id AS doc_id", "IF(id % 10 = 0, 1, IF(id % 10 = 1, NULL, 0)) AS toxic")
    found = [r.toxic for r in toxicity.labelled_texts(texts, labels.filter("doc_id < 50"), max_rows=8).collect()]
    assert sorted(found) == [0] * 8 + [1] * 5


def test_quality_rules(docs, empty):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert judge_quality(empty).count() == 0
    for r in rows():
        words = (r[1] or "").split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 300 else None
        got = found[r[0]]
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert covered is None or got.n_repeat_words == len(covered)


def test_references_are_histograms(spark):
    """Made up for the test: shares of two texts whose medians do not add up to 1."""
    rows = [("en", i, False, 10, 10, [i, 10 - i], [10 - i, i]) for i in (1, 2, 9)]
    features = spark.createDataFrame(
        rows, "language string, text_hash long, base_failed boolean, n_characters int, n_words int, character_counts array<int>, word_counts array<int>"
    )
    found = language_references(features).first()
    assert sum(found.character_reference) == pytest.approx(1) == sum(found.word_reference)


def test_near_duplicates(docs, empty):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count() and near_duplicates(empty).count() == 0
    prints = {(r[0], fingerprint(r[1])) for r in rows()}
    for r in found:
        near, grown = {int(r.fingerprint, 16)}, True
        while grown:
            more = {p for _, p in prints if any((p ^ q).bit_count() <= 4 for q in near)} | near
            grown, near = more != near, more
        assert r.component_id == min((i for i, p in prints if p in near and i is not None), default=None)


# The more bits vary freely and may differ, the fewer groups of so few members can be ruled out.
@pytest.mark.parametrize("free_bits, distance, most_compared", [(14, 2, 0.5), (40, 4, 0.75)])
def test_gray_index_links_like_all_pairs_and_skips_groups(free_bits, distance, most_compared):
    pick = np.random.default_rng(3)
    members = pick.integers(0, 1 << free_bits, 700, np.uint64) << np.uint64(20)
    members = np.unique(np.r_[members, members[:200] ^ np.uint64(5 << 22)])
    index = GrayIndex(members)
    links = [(int(a), int(b)) for a, b in links_below(index, distance)]
    group = {int(m): int(m) for m in members}
    root = lambda x: x if group[x] == x else root(group[x])
    for a, b in links:
        assert (a ^ b).bit_count() <= distance and root(a) != root(b)
        group[root(b)] = root(a)
    close = [(int(a), int(b)) for a in members for b in members[np.bitwise_count(members ^ a) <= distance]]
    assert all(root(a) == root(b) for a, b in close)
    all_pairs = len(members) * (len(members) - 1) / 2
    assert len(index.levels) > 2 and index.compared < most_compared * all_pairs


def test_nodes_may_span_batches():
    node = np.repeat([1, 2, 3, 4], [1, 5, 1, 3])
    members = np.arange(10)
    cut = lambda edges: [pd.DataFrame({"node": node[a:b], "fingerprint": members[a:b]}) for a, b in zip(edges, edges[1:])]
    found = [sorted(map(tuple, pd.concat(link_nodes(64)(iter(cut(e)))).to_numpy())) for e in ([0, 10], [0, 2, 4, 4, 6, 8, 10], range(11))]
    assert len(found[0]) == 4 + 2 and found[0] == found[1] == found[2]


def test_components_of_chains(spark):
    edges = [*pairwise(range(40)), (100, 99), (99, 101), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(40)} | {i: 99 for i in (99, 100, 101)}


def test_segmentations_are_summed():
    pieces = {"a": 0, "b": 1, "ab": 2, "▁": 3, "▁a": 4, "ba": 5}
    prices = np.random.default_rng(4).random((7, 2))
    ways = lambda w: prices[6] * 0 + 1 if not w else prices[6] * ways(w[1:]) + sum(
        prices[n] * ways(w[len(p) :]) for p, n in pieces.items() if w.startswith(p)
    )
    words = ["a", "abba", "bcab"]
    found = language_id.Lattice(words, language_id.PieceTrie(pieces), 6).likelihoods(prices)
    assert np.allclose(found, [np.log(ways("▁" + w)) for w in words])


def test_language_of_odd_texts(spark, docs, empty):
    model = language_id.learn(docs, load_vocabulary())
    found = {r.doc_id: r.found for r in docs.select("doc_id", model.predict(docs.text).alias("found")).collect()}
    assert {i for i, f in found.items() if f.language == "und"} == {50, 51, 52, 53}
    nothing = language_id.learn(empty, load_vocabulary())
    assert {r.found.language for r in docs.select(nothing.predict(docs.text).alias("found")).collect()} == {"und"}


def test_languages_with_rare_words_are_learned(spark):
    texts = [("one two three four five " * 9, "en"), ("дом лес река", "ru")]
    model = language_id.learn(spark.createDataFrame(texts, "text string, lang string"), load_vocabulary())
    assert model.languages == ("en", "ru")


def test_long_words_are_learned_to_their_end(spark):
    # Made up: the languages differ only after 150 letters without a space.
    texts = [("a" * 150 + "der" * 20, "x"), ("a" * 150 + "ung" * 20, "y")]
    model = language_id.learn(spark.createDataFrame(texts, "text string, lang string"), load_vocabulary())
    asked = spark.createDataFrame([("derder",), ("ungung",)], "text string")
    assert [r[0].language for r in asked.select(model.predict(asked.text)).collect()] == ["x", "y"]


def test_sampled_texts(spark):
    texts = [(f"text {i % 700}", "a" if i % 50 else "b") for i in range(2100)] + [(None, "a"), ("x", None)]
    sampled = language_id.sampled_texts(spark.createDataFrame(texts, "text string, lang string"), "text", "lang", 20)
    found = [tuple(r) for r in sampled.collect()]
    assert len(set(found)) == len(found) and sorted(lang for lang, _ in found) == ["a"] * 20 + ["b"] * 14


def test_encoding_round_trip(docs, empty):
    vocabulary = load_vocabulary()
    encoded = encode(docs, vocabulary, chunk=500)
    found = encoded.select("text", decode(encoded.token_ids, vocabulary).alias("back")).collect()
    assert len(found) == docs.count() and all(r.text == r.back for r in found)
    assert encode(empty, vocabulary).count() == 0


def test_chunks_score_like_the_whole_text():
    coder = Coder(load_vocabulary())
    score = lambda ids: coder.scores[ids].sum()
    for text in (" the house of the old dog" * 9, " " + "unbroken" * 60, " a▁b  c\n\n d é" * 20):
        chunks = [text[i : i + 50] for i in range(0, len(text), 50)]
        aheads = [c[: coder.states - 1] for c in chunks[1:]] + [""]
        states = border_states(np.stack([coder.transfer(c, a) for c, a in zip(chunks, aheads)]))
        ids = np.concatenate(coder.encode([c[i:] + a[:j] for c, a, i, j in zip(chunks, aheads, states, states[1:])]))
        assert coder.decode(ids) == text[1:]
        assert np.isclose(score(ids), score(coder.encode([text])[0]))


def left_by_brute_force(texts: dict, min_words: int) -> dict:
    """The words of each document that no passage shared with an earlier one covers."""
    first, left = {}, {}
    for i, words in sorted((i, t.split()) for i, t in texts.items() if i is not None):
        starts = [tuple(words[k : k + min_words]) for k in range(len(words) - min_words + 1)]
        gone = {k + n for k, w in enumerate(starts) if first.setdefault(w, i) < i for n in range(min_words)}
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def test_repeats_go_from_later_documents(docs, empty):
    found = {r.doc_id: r.text for r in drop_repeats(docs).collect()}
    assert drop_repeats(empty).count() == 0
    texts = {r[0]: r[1] or "" for r in rows()}
    assert found[None] == texts[None]
    for i, words in left_by_brute_force(texts, 50).items():
        assert (found[i] or "").split() == words


def test_repeats_that_the_earliest_document_does_not_have(spark):
    """Pieces recur in ever new surroundings, some with a word changed, some twice in a text or as one repeated word."""
    pick = random.Random(7)
    word = lambda: pick.choice("the of and a to in cat dog runs sees house tree old new big".split())
    pieces = [[word() for _ in range(n)] for n in (8, 14, 14, 20, 33, 70)] + [["again"] * 45]
    texts = {}
    for i in range(120):
        words = [w for _ in range(pick.randint(0, 7)) for w in pick.choice(pieces)]
        if words and i % 3 == 0:
            words[pick.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    for min_words in (20, 50):
        found = {r.doc_id: r.text.split() for r in drop_repeats(docs, min_words).collect()}
        assert found == left_by_brute_force(texts, min_words)


def test_url_rules(spark):
    urls = ["http://A.example.net/en/1", "http://b.net/x", "x://example.com/de/?q", "https://o.org/fr/1#a", "http://o.org", "none", None]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = [(r.rule, r.verdict) for r in filter_urls(pages).orderBy("page_id").collect()]
    expected = [("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert found == expected + [(None, "allow")] * 3


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    links = "<a href='http://bad.net/'>x</a>"
    pages = spark.createDataFrame([(1, "http://bad.net/", ""), (2, "http://friend.com/", links)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in filter_urls(pages, max_distrust=0.4).collect()} == {1: "block", 2: "block"}


def test_smallest_capacity():
    pick = random.Random(5)
    for _ in range(200):
        sizes, shards = [pick.randint(0, 20) for _ in range(pick.randint(0, 8))], pick.randint(1, 4)
        best = lambda i, k: sum(sizes[i:]) if k == 1 else min(max(sum(sizes[i:j]), best(j, k - 1)) for j in range(i, len(sizes) + 1))
        ends = cuts(sizes, shards)
        assert max(sum(sizes[a:b]) for a, b in pairwise([0, *ends])) == best(0, shards) and ends[-1] == len(sizes)
    assert set(assign({1: 1000, 2: 10, 3: 10}, 3).values()) == {0, 1, 2}


def test_shards(docs, empty):
    found = shard(docs, 4).toPandas()
    assert len(found) == docs.count() and shard(empty, 4).count() == 0
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1


def test_targets_share_what_capped_sources_leave():
    assert targets({"a": 10, "b": 100, None: 10}, (1, 1, 1), 3) == {"a": 30.0, None: 30.0, "b": 60.0}


def test_mix(docs, empty):
    found = mix(docs).toPandas()
    assert len(found) == docs.count() and mix(empty).count() == 0
    assert found["finishes"].map(len).max() <= 3
    taken = (found["size"] * found["finishes"].map(len)).sum()
    assert taken <= found["size"].sum()


def test_mix_of_sources_without_words(spark):
    texts = spark.createDataFrame([(1, "a b c", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, source string")
    assert {r.doc_id: (r.target, len(r.finishes)) for r in mix(texts).collect()} == {1: (3.0, 1), 2: (0.0, 0), 3: (0.0, 0)}


def test_nearest_vectors(spark):
    pick = np.random.default_rng(6)
    vectors = [(i, pick.integers(-9, 9, 5).astype(float).tolist()) for i in range(60)] + [(i, [1.0] * 5) for i in range(60, 90)]
    odd = [(90, None), (91, [1.0, None, 1.0, 1.0, 1.0]), (92, [float("nan")] * 5), (93, []), (None, [1.0] * 5), vectors[3]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, table.filter("vec_id % 7 = 0"), 5).collect()}
    for q, v in vectors[::7]:
        best = sorted((-int(256 * 256 * np.dot(v, w)), i) for i, w in vectors if i != q)[:5]
        assert [found[q, rank] for rank in range(1, 6)] == [(i, -s) for s, i in best]


def test_nearest_of_huge_vectors(spark):
    vectors = [(1, [1e17, 1.0]), (2, [1e14, 0.0]), (3, [-1e300, 0.0]), (4, [2.0, 1.0]), (5, [1.0, 3.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, table.filter("vec_id in (1, 5)"), 4).collect()}
    most = 2**63 - 1
    assert [found[1, rank] for rank in (1, 2, 3, 4)] == [(2, most), (4, most), (5, most), (3, -most - 1)]
    assert found[5, 1] == (1, most) and found[5, 3] == (4, 256 * 256 * 5)


def test_blocks_follow_the_number_of_vectors(spark):
    vectors = spark.range(100).selectExpr("id", "array(double(id)) AS vector")
    assert [in_blocks(vectors.repartition(n), 40).count() <= 5 for n in (1, 16, 64)] == [True] * 3


def test_near_copies_are_told_apart_by_text(spark):
    # Made up: ids 2 and 3 are each shared by different texts, and some rows have no id.
    pick = random.Random(7)
    a, b, c, d = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(900)) for _ in range(4))
    texts = [(1, a), (2, a), (2, b), (3, c), (3, c + " end"), (None, b), (None, d), (None, d), (None, d + " end")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(found) == 4 and set(found) == {(1, a), (2, b), (3, c), (None, d)}


def test_pipeline(spark, docs, empty):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").persist()
        assert kept.columns == docs.columns
    assert not {41, 50, 51, 52, 53} & {r.doc_id for r in kept.select("doc_id").collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() == kept.count()

"""Ranked search against scores of all documents."""

import math
import re
from collections import Counter

import numpy as np

from learnlog.llm.lexical_search import Queries, Searcher, search, terms
from tests.llm.conftest import table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(i, Counter(split(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            if own:
                size = 50 + 50 * own.total() * n_docs // n_terms
                scores.append((-sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * size))
                    for t in set(split(text)) if own[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def results(found):
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_scores_of_all_documents(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"W{int(w)}" for w in draw.zipf(1.3, draw.integers(1, 60)) % 400) for _ in range(600)]
    texts[3:6] = [None, "", "  ...  "]
    texts[10:20] = [texts[9]] * 10
    texts += ["w7 " * 50_000, "Ünï w1,w2;w2 Ünï"]
    items = [(i, " ".join(f"w{int(w)}" for w in draw.zipf(1.3, 8) % 400)) for i in range(20)] + [(20, "ünï Ünï"), (21, None), (22, "!"), (23, "absent")]
    docs = table(spark, texts, score=["x"] * len(texts), term=["y"] * len(texts))
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(list(enumerate(texts)), items, 7)
    assert results(search(docs.repartition(5), queries, k=7)) == expected
    assert results(search(docs, queries, k=7, block=6)) == expected


def test_odd_items_and_empty_tables(spark):
    docs = table(spark, ["red fox", "red hen", "blue hen"])
    items = spark.createDataFrame([("a", "red"), ("a", "fox"), ("a", "red"), (None, "hen")], "item_id string, text string")
    found = {(r.item_id, r.rank): r.doc_id for r in search(docs, items).collect()}
    assert found == {("a", 1): 0, ("a", 2): 1, (None, 1): 1, (None, 2): 2}
    assert results(search(docs, items.limit(0))) == [] == results(search(docs.limit(0), items)) == results(search(table(spark, [None, "?"]), items))


def test_bounds_are_never_exceeded():
    draw = np.random.default_rng(1)
    vocabulary = {b"w%d" % i: i for i in range(300)}
    members = [draw.choice(300, 10, replace=False) for _ in range(30)]
    queries = Queries(list(range(30)), vocabulary, members, draw.integers(1, 9000, 300), 100, 5000, [1] * 30)
    for size in (1, 20, 500):
        counts = Counter(b"w%d" % i for i in draw.integers(0, 600, size))
        exact = [sum(int(queries.weights[t]) * (10**9 * counts[b"w%d" % t] // (1000 * counts[b"w%d" % t] + 2000)) for t in m) for m in members]
        assert (Searcher(queries, 5).bounds(counts, 100) >= exact).all()


def test_terms():
    assert terms("A-b_c\tÀÉ 1x\x7f ".encode()) == [b"a", b"b", b"c", "ÀÉ".encode(), b"1x", " ".encode()]

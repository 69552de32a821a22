"""Mixing against a plain version of the reshared targets."""

import re

from learnlog.llm.mixing import mix
from tests.llm.conftest import table


def plain_targets(sizes, cap=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped = set()
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in capped)
        target = {s: cap * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in order}
        above = {s for s in free if target[s] > cap * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_targets_and_budgets(corpus):
    rows = mix(corpus).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for r in rows:
        assert r.size == words(r.text) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes)
    assert len(rows) == corpus.count()
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert abs(own[0].target - want[source]) < 1e-6 * max(1, size)
        assert abs(sum(r.taken for r in own) - want[source]) <= max(r.size for r in own) / 2 + 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix(corpus.repartition(7)).collect()), key=str)


def test_odd_rows(spark):
    docs = table(spark, [None, "", "a b", "a b", "c"], source=[None, "x", "x", "x", None], size=["1", "2", "3", "4", "5"])
    rows = {r.doc_id: r for r in mix(docs).collect()}
    assert rows[0].taken == rows[1].taken == 0 and rows[0].size == 0
    assert mix(docs.limit(0)).count() == 0
    assert {r.taken for r in mix(table(spark, ["", None], source=["x", "y"])).collect()} == {0}

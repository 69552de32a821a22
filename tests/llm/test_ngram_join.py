"""Linked documents against a comparison of all pairs."""

import random

from learnlog.llm.graph import components
from learnlog.llm.ngram_join import link_groups
from tests.llm.conftest import table


def plain(texts):
    """(set size, component) of each text, from all pairs."""
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_equal_to_all_pairs(spark):
    """Made-up texts: chains of small changes, exact copies, short and odd ones."""
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one  TWO", "a b c d e", "a b c d e f", "a b c d e f g h i", "É é", "é é"]
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 12, 40, 150, 600]))]
        for _ in range(rng.choice([1, 2, 8])):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // rng.choice([25, 50, 80]))):
                words[rng.randrange(len(words))] = f"v{rng.randrange(9000)}"
    base = [f"x{i}" for i in range(200)]
    for i in range(150):
        texts.append(" ".join(base[:i % 190] + [f"y{i}"] + base[i % 190 + 1:]))
    docs = table(spark, texts, component_id=["x"] * len(texts)).repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(docs).collect()}
    assert found == plain(texts)


def test_empty_table(spark):
    assert link_groups(table(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(200, 260)}, 7: 7}

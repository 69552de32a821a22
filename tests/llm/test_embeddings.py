"""Near duplicates and top-k search against all pairs of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlog.llm.embedding_dedup import near_duplicates
from learnlog.llm.top_k import top_k

KINDS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: random ones, near and exact copies in a large group, and odd ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 16))
    made = [*base, *(base[:300] + rng.normal(scale=0.03, size=(300, 16))), *(base[7] + rng.normal(scale=0.12, size=(400, 16))), *([base[9]] * 200)]
    out = [(i, v.astype(np.float32).tolist(), i % 3 if i < 1800 else 1) for i, v in enumerate(made)]
    out += [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, out[3][1], None), (9020, [float("inf")] * 16, 2), (9040, [], 1)]
    return out


def test_near_duplicates(spark, rows):
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, KINDS).repartition(5)).collect()}
    assert sorted(found) == [r[0] for r in rows]
    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    m = np.array([r[1] for r in good], float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (m @ m.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    counted = np.array([found[r[0]].n_links for r in good])
    assert (counted <= linked.sum(axis=1)).all()
    assert counted.sum() >= 0.97 * linked.sum()
    for r in rows:
        if r[0] >= 9000:
            assert (found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (0, r[0], True)


def groups_of(linked):
    """The smallest row that each row is connected with."""
    group = np.arange(len(linked))
    while True:
        least = np.array([group[[i, *np.flatnonzero(row)]].min() for i, row in enumerate(linked)])
        least = least[least]
        if (least == group).all():
            return group
        group = least


@pytest.mark.parametrize("shard", [500, 8000])
def test_all_links_of_a_group_larger_than_a_shard(spark, shard):
    # Made-up vectors: near copies that mostly link, and random ones.
    rng = np.random.default_rng(6)
    made = np.concatenate([rng.normal(size=16) + rng.normal(scale=0.1, size=(5500, 16)), rng.normal(size=(500, 16))])
    check_exact(spark, made, shard)


def test_links_between_dense_groups(spark):
    # Made-up vectors: two tight groups whose members are all within range of each other.
    rng = np.random.default_rng(7)
    centre, aside = np.eye(16)[0], np.eye(16)[1] * 0.17
    made = np.concatenate([c + rng.normal(scale=0.001, size=(300, 16)) for c in (centre, centre + aside)])
    check_exact(spark, made, 8000)


def check_exact(spark, made, shard):
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    found = sorted(near_duplicates(frame.repartition(4), shard=shard).collect())
    units = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    np.fill_diagonal(linked, False)
    assert linked.sum() > len(made)
    assert [r.n_links for r in found] == linked.sum(axis=1).tolist()
    assert [r.component_id for r in found] == groups_of(linked).tolist()


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 40_000, "SCORES": 5_000, "TASKS": 7, "BINS": 64}])
def test_top_k(spark, rows, limits, monkeypatch):
    """One block of queries and one histogram, then many blocks and refined histograms."""
    for name, value in limits.items():
        monkeypatch.setattr(f"learnlog.llm.top_k.{name}", value)
    frame = spark.createDataFrame(rows, KINDS).repartition(5)
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    ids, whole = np.array([r[0] for r in good]), np.floor(np.array([r[1] for r in good], float) * 64).astype(int)
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        want += [(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)]
    assert sorted(map(tuple, top_k(frame, F.col("vec_id") % 20 == 0, 20).collect())) == sorted(want)


def test_few_or_no_vectors(spark, rows):
    few = spark.createDataFrame(rows[:3], KINDS)
    assert top_k(few, F.col("vec_id") == 0, 20).count() == 2
    assert top_k(few.limit(0), F.col("vec_id") == 0, 20).count() == 0
    assert near_duplicates(few.limit(0)).count() == 0
    assert near_duplicates(few.limit(1)).count() == 1

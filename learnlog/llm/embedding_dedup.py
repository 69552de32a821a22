"""Near-duplicate embeddings: all pairs of vectors within range, none left out.

Vectors are dealt to shards by their nearest centroid. A vector is also compared
with every other shard that could hold a vector within range, so each pair within
range meets in exactly one shard. Links are decided on the cosine in double precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.graph import components
from learnlog.llm.samples import bounded_sample
from learnlog.llm.vectors import integers, matrix, pack, usable
from learnlog.runtime import materialize

COSINE = 0.98
# Bound on the vectors that centroids are fitted on, and on the centroids of a label.
SAMPLE = 20_000
CENTROIDS = 256
# Vectors of a label for each centroid. Larger shards need fewer copies of a vector.
SHARD = 8_000
# Vectors that come to a shard's comparison at a time, and bound on the cosines held.
BLOCK, COSINES = 2_048, 4_000_000


def centroids(sample: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Unit centroids by spherical k-means, started from rows spread over the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def shards_in_range(units: np.ndarray, centres: np.ndarray, cosine: float) -> list[list[int]]:
    """The shard of each unit vector, that of its nearest centroid, and after it the
    shards whose vectors it has to be compared with.

    A vector of shard s lies on the side of centroid s of the plane halfway between s
    and any other centroid. Vectors within range are at most `reach` apart, so only a
    vector that is no further than this from the plane can have one behind it. Of two
    shards that are to be compared, one sends its vectors to the other.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    scores, every = units @ centres.T, np.arange(len(centres))
    home = scores.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    near = scores.max(axis=1, keepdims=True) - scores <= reach * apart[home] + 1e-9
    sends = (every > home[:, None]) == ((every + home[:, None]) % 2 == 0)
    return [[int(h), *np.flatnonzero(n).tolist()] for h, n in zip(home, near & sends & (every != home[:, None]))]


class Shard:
    """The vectors of one shard met so far, with their links and groups."""

    def __init__(self, width: int):
        self.units, self.ids = np.zeros((0, width)), np.zeros(0, np.int64)
        self.copies, self.links, self.root = (np.zeros(0, np.int64) for _ in range(3))

    def compare(self, units: np.ndarray, ids: np.ndarray, copies: np.ndarray, own: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Add the vectors that are the shard's `own`, and compare all given ones with
        the shard's earlier vectors. Returns the links and one linked vector (or
        itself) of those from other shards, which have to come last."""
        before = len(self.ids)
        self.units, self.ids = np.concatenate([self.units, units[own]]), np.concatenate([self.ids, ids[own]])
        self.copies, self.links = np.concatenate([self.copies, copies[own]]), np.concatenate([self.links, copies[own] - 1])
        self.root = np.concatenate([self.root, np.arange(before, len(self.ids))])
        # A vector of the shard meets those before it, so that each pair counts once.
        until = np.where(own, before + np.cumsum(own) - 1, len(self.ids))
        links, linked = np.zeros(len(ids), np.int64), ids.copy()
        step = max(1, COSINES // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            within = (units[part] @ self.units.T >= cosine) & (np.arange(len(self.ids)) < until[part, None])
            for i in np.flatnonzero(within.any(axis=1)):
                found, row = np.flatnonzero(within[i]), start + i
                links[row] = self.copies[found].sum()
                self.links[found] += copies[row]
                linked[row] = self.ids[found[0]]
                roots = self.root[np.append(found, until[row])] if own[row] else self.root[found]
                if (roots != roots[0]).any():
                    self.root[np.isin(self.root, roots)] = roots.min()
        self.links[before:] += links[own]
        return links[~own], linked[~own]


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    shard: int = SHARD) -> DataFrame:
    """One row for each row of `vectors`: vec_id, n_links (other vectors linked
    directly), component_id (smallest key reachable, itself included) and kept.

    Vectors link within a label that is not null. Those that are null, empty or zero or
    hold null or non-finite components link with nothing. Equal vectors are searched
    once and counted as often as they occur. `shard` is the size of shards aimed at.
    """
    values = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), values.alias("v"))
    fit_for = usable("v") & F.col("label").isNotNull() & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    full = rows.where(fit_for).withColumn("print", F.xxhash64("v", "label"))
    classes = materialize(full.groupBy("label", "print", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")

    # Centroids per label from a bounded sample, as many as its size asks for.
    sizes = {r.label: r.n for r in classes.groupBy("label").agg(F.count("*").alias("n")).collect()}
    sample: dict[int, list] = {}
    for r in bounded_sample(classes, "id", SAMPLE).select("label", "id", "v").collect():
        sample.setdefault(r.label, []).append(r.v)
    centres = {l: centroids(_unit(np.array(v)), min(CENTROIDS, -(-sizes[l] // shard))) for l, v in sample.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches):
        for batch in batches:
            labels = np.array(batch.column("label"))
            for l in np.unique(labels):
                part = batch.filter(pa.array(labels == l))
                units = _unit(np.array(part.column("v").to_pylist()))
                near = shards_in_range(units, shared.value[l], cosine) if l in shared.value else [[0]] * len(units)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("label", "id", "copies", "v")] + [pa.array(near, pa.list_(pa.int64()))],
                                                 ["label", "id", "copies", "v", "shards"])

    dealt = classes.select("label", "id", "copies", "v").mapInArrow(assign, "label long, id long, copies long, v array<double>, shards array<long>")
    placed = dealt.select("label", "id", "copies", "v", F.posexplode("shards").alias("place", "shard")).withColumn("guest", F.when(F.col("place") > 0, 1).otherwise(0))

    def search(batches):
        at, held = None, None
        for r in _rows(batches):
            if (r["label"], r["shard"]) != at:
                if held:
                    yield _found(held.ids, held.ids[held.root], held.links)
                at, held = (r["label"], r["shard"]), None
            guest, ids, copies = (integers(r[c]) for c in ("guest", "id", "copies"))
            units = _unit(matrix(r["v"], len(ids)))
            held = held or Shard(units.shape[1])
            links, linked = held.compare(units, ids, copies, guest == 0, cosine)
            yield _found(ids[guest == 1], linked, links)
        if held:
            yield _found(held.ids, held.ids[held.root], held.links)

    # A shard's packed rows follow each other in one partition, its own vectors first.
    packed = pack(placed, ["label", "shard"], ["guest", "id", "copies"], "v", most=BLOCK)
    searched = materialize(packed.mapInArrow(search, "id long, root long, n long"), "searched")
    groups = components(searched.select(F.col("id").alias("a"), F.col("root").alias("b")))
    results = (searched.groupBy("id").agg(F.sum("n").alias("n_links")).join(groups, F.col("id") == groups["node"], "left")
               .select("id", "n_links", F.coalesce("component", "id").alias("component_id")))
    named = classes.select("label", "print", "v", "id").join(results, "id").drop("id")
    linked = full.join(named, ["label", "print", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~fit_for | fit_for.isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _found(ids: np.ndarray, root: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"id": ids, "root": root, "n": links})


def _rows(batches):
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))

"""Documents linked by a high share of common word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Documents that could link are brought together by min-hash bands, and
each such cluster is joined by signature trees: every node holds the OR of its
documents' token bitmaps and the range of their sizes. Two trees are descended
together, and a pair of nodes is left as soon as the largest overlap that it could
hold is too small. Links are decided on the sets themselves.
"""

from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm.graph import components
from learnlog.llm.piece_cache import PieceCache, slices, worker_cache
from learnlog.runtime import materialize

WORDS = 5
PERCENT = 75

# Two sets of the least similarity share no band with probability
# (1 - 0.75 ** 4) ** 56, or 6 in 10 billion.
BANDS, ROWS = 56, 4
BLOCK = 48
FANOUT = 6
_random = np.random.default_rng(20240101)
MULTIPLIERS = (_random.integers(0, 2**31, (BANDS * ROWS, 1)) * 2 + 1).astype(np.uint32)
MASKS = _random.integers(0, 2**32, (BANDS * ROWS, 1)).astype(np.uint32)
PLACES = (_random.integers(0, 2**62, 64) * 2 + 1).astype(np.uint64)


def _hash_words(words: list[bytes]) -> list[int]:
    import xxhash

    return [xxhash.xxh3_64_intdigest(w) for w in words]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of `words` words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    is one shingle; one without words has none.
    """
    out = []
    cache = worker_cache("shingles", lambda: PieceCache(_hash_words))
    for found in cache.encode([t.encode("utf-8", "surrogatepass").lower().split() for t in texts]):
        own = np.fromiter(found, np.uint64)
        if not len(own):
            out.append(own)
            continue
        length = min(words, len(own))
        total = np.zeros(len(own) - length + 1, np.uint64)
        for i in range(length):
            total += _mixed(own[i: len(own) - length + 1 + i] + PLACES[i]) * PLACES[length + i]
        out.append(np.unique(_mixed(total)))
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """The set's min-hash bands, each as one number."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        least = np.minimum(least, ((short[i: i + 1024] ^ MASKS) * MULTIPLIERS).min(axis=1))
    parts = least.astype(np.uint64).reshape(BANDS, ROWS)
    return _mixed((_mixed(parts + PLACES[:ROWS]) * PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


@dataclass
class Node:
    """Documents below a node: the OR of their bitmaps, the range of their sizes, and
    the fewest bits that one of them sets."""
    bitmap: int
    least: int
    most: int
    bits: int
    children: list = field(default_factory=list)
    document: int = -1


def signature_tree(sets: list[np.ndarray], which: list[int], width: int) -> Node:
    """A tree over the sets numbered `which`, neighbours in size below one node."""
    nodes = []
    for i in sorted(which, key=lambda i: (len(sets[i]), i)):
        marks = np.zeros(width, np.uint8)
        marks[(sets[i] % np.uint64(width)).astype(np.int64)] = 1
        bitmap = int.from_bytes(np.packbits(marks).tobytes(), "big")
        nodes.append(Node(bitmap, len(sets[i]), len(sets[i]), bitmap.bit_count(), document=i))
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), FANOUT):
            below = nodes[i: i + FANOUT]
            joined = 0
            for n in below:
                joined |= n.bitmap
            above.append(Node(joined, min(n.least for n in below), max(n.most for n in below), min(n.bits for n in below), below))
        nodes = above
    return nodes[0]


def tree_links(sets: list[np.ndarray], left: list[int], right: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between sets of `left` and `right`, enough of them to connect all that
    any link connects; a pair that is connected already isn't compared."""
    if not left or not right:
        return []
    width = 1 << max(8, int(max(len(sets[i]) for i in {*left, *right}) * 4).bit_length())
    a = signature_tree(sets, left, width)
    b = a if left == right else signature_tree(sets, right, width)
    root = {i: i for i in {*left, *right}}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, stack = [], [(a, b)]
    while stack:
        x, y = stack.pop()
        if x.document >= 0 and y.document >= 0:
            if find(x.document) == find(y.document):
                continue
        common = (x.bitmap & y.bitmap).bit_count()
        # What a set marks outside the common bits, the other side doesn't hold.
        overlap = min(x.most - max(0, x.bits - common), y.most - max(0, y.bits - common), x.most, y.most)
        if 100 * overlap < percent * (max(x.least, overlap) + max(y.least, overlap) - overlap):
            continue
        if x.document >= 0 and y.document >= 0:
            shared = len(np.intersect1d(sets[x.document], sets[y.document], assume_unique=True))
            if 100 * shared >= percent * (x.most + y.most - shared):
                links.append((x.document, y.document))
                root[find(x.document)] = find(y.document)
        elif x is y:
            stack.extend((c, d) for i, c in enumerate(x.children) for d in x.children[i:])
        elif y.document >= 0 or x.document < 0 and x.most >= y.most:
            stack.extend((c, y) for c in x.children)
        else:
            stack.extend((x, c) for c in y.children)
    return links


def profiles(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit print of the shingle set, and its bands."""
    def run(batches):
        for batch in batches:
            for part, texts in slices(batch, text):
                sets = shingle_sets(texts, words)
                prints = [(int(s.sum(dtype=np.uint64).view(np.int64)), int(_mixed(s).sum(dtype=np.uint64).view(np.int64))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                     pa.array([p[1] for p in prints], pa.int64()), pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "p", "q", "bands"])

    return docs.select(key, text).mapInArrow(run, "doc_id long, n_shingles long, p long, q long, bands array<long>")


def link_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of `docs`: doc_id, n_shingles, representative_id (the
    smallest key with the same shingle set) and component_id (the smallest key
    reachable by links, itself included).

    The key is an integer. Texts that are null or have no words link with nothing.
    `percent` is 75 or more, which the bands are made for.
    """
    found = materialize(profiles(docs, text, key, words), "profiles")
    same = ["n_shingles", "p", "q"]
    full = found.where("n_shingles > 0")
    classes = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("representative_id")), "classes")
    distinct = full.join(classes.select(F.col("representative_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    keyed = distinct.select("doc_id", F.explode("bands").alias("band")).where("band is not null").repartition("band")
    centres = keyed.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = keyed.join(centres, "band").select(F.col("doc_id").alias("a"), "b").where("a > b").distinct()
    clusters = components(near).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster")

    # Upper nodes of the trees: a cluster's sizes in classes that only neighbours can
    # link with, each dealt into blocks of a few documents.
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent))).cast("long")
    sized = clusters.join(distinct.select("doc_id", "n_shingles"), "doc_id").withColumn("size_class", size_class)
    counts = sized.groupBy("cluster", "size_class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = materialize(sized.join(counts, ["cluster", "size_class"])
                          .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).drop("blocks"), "members")
    with early_filter(docs.sparkSession):
        own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        texts = materialize(own.join(members.where("size_class >= 0"), "doc_id").dropDuplicates(["doc_id"]), "texts")

    # First every block meets itself and the first block of its own and the next class.
    # Blocks that are one component by then needn't meet any more.
    block = ["cluster", "size_class", "block"]
    links = _join_blocks(texts, _pairs(members.select(*block).distinct(), (F.col("j") == 0) | (F.col("i") == F.col("j")) & (F.col("s") == F.col("t"))), words, percent)
    first = materialize(links, "links")
    joined = members.join(components(first).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    blocks = joined.groupBy(*block).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_pairs = _pairs(blocks, (F.col("j") != 0) & ((F.col("i") != F.col("j")) | (F.col("s") != F.col("t")))
                        & ~((F.col("low") == F.col("high")) & (F.col("low") == F.col("low2")) & (F.col("low2") == F.col("high2"))))
    second = _join_blocks(texts, open_pairs, words, percent)
    groups = components(first.union(second)).withColumnRenamed("node", "representative_id")
    placed = classes.join(groups, "representative_id", "left").select(
        *same, "representative_id", F.coalesce("component", "representative_id").alias("component_id"))
    return found.join(placed, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("representative_id", "doc_id").alias("representative_id"), F.coalesce("component_id", "doc_id").alias("component_id"))


@contextmanager
def early_filter(spark: SparkSession):
    """Lets joins drop rows before they are shuffled, by a bloom filter of the other
    side's keys, for tables of any size. The filter has a fixed size: beyond some
    million keys it drops fewer rows, never a row that has a match. Spark only makes
    one for a side that has a condition of its own.
    """
    wanted = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
              "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _pairs(blocks: DataFrame, wanted) -> DataFrame:
    """Pairs of blocks of a cluster in the same or neighbouring size classes, numbered by `unit`."""
    ends = ["low", "high"] if "low" in blocks.columns else []
    left = blocks.select("cluster", F.col("size_class").alias("s"), F.col("block").alias("i"), *ends, F.explode(F.array("size_class", F.col("size_class") + 1)).alias("t"))
    right = blocks.select("cluster", F.col("size_class").alias("t"), F.col("block").alias("j"), *[F.col(e).alias(e + "2") for e in ends])
    pairs = left.join(right, ["cluster", "t"]).where((F.col("s") != F.col("t")) | (F.col("i") >= F.col("j"))).where(wanted)
    return pairs.select("cluster", "s", "i", "t", "j", F.xxhash64("cluster", "s", "i", "t", "j").alias("unit"))


def _join_blocks(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each pair of blocks."""
    sides = pairs.select("cluster", "unit", F.explode(F.array(
        F.struct(F.col("s").alias("size_class"), F.col("i").alias("block"), F.lit(0).alias("side")),
        F.struct(F.col("t").alias("size_class"), F.col("j").alias("block"), F.lit(1).alias("side")))).alias("b")).select("cluster", "unit", "b.*")

    def run(batches):
        rows = (r for batch in batches for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist())
        for _, own in groupby(rows, lambda r: r["unit"]):
            own = list({(r["side"], r["doc_id"]): r for r in own}.values())
            sets = shingle_sets([r["text"] for r in own], words)
            left, right = ([i for i, r in enumerate(own) if r["side"] == side] for side in (0, 1))
            if {own[i]["doc_id"] for i in left} == {own[i]["doc_id"] for i in right}:
                right = left
            found = tree_links(sets, left, right, percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([own[i]["doc_id"] for i, _ in found], pa.int64()), "b": pa.array([own[j]["doc_id"] for _, j in found], pa.int64())})

    held = texts.join(sides, ["cluster", "size_class", "block"]).select("unit", "side", "doc_id", "text")
    return held.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "a long, b long")

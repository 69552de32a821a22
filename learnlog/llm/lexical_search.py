"""The best documents for each query by the words that they share.

A document's impact for a term grows with the term's share of the document. Each
document folds its impacts into a short array: a term's hash picks a place, and a
place keeps the largest impact of its terms. Looking up a query's terms there gives
a score that the document cannot exceed. Documents are then scored exactly, those
with the highest bound first, until no bound reaches the worst score still needed.
"""

import heapq
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms are runs of digits, letters A to Z and all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Queries that are searched for together; their terms are sent to every task.
QUERY_BLOCK = 1_000
# Places of a document's array for each of its terms.
PLACES = 8
# One in so many documents is searched first, for scores that the best documents reach.
PROBE = 64
# The best documents of a query are merged in so many parts before they meet.
PARTS = 64


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """A block of queries: weights of their terms, and for each query the terms' numbers."""
    ids: list
    vocabulary: dict[bytes, int]
    members: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    n_docs: int = 0
    n_terms: int = 0
    # A score that each query's kth best document is known to reach.
    floors: list[int] = field(default_factory=list)


def _texts(docs: DataFrame, text: str, *more) -> DataFrame:
    return docs.select(*more, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))


def weigh(docs: DataFrame, queries: Queries, text: str) -> Queries:
    """Add the weights of the terms, from counts over all documents."""
    known = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches):
        vocabulary, found, n_docs, n_terms = known.value, np.zeros(len(known.value), np.int64), 0, 0
        for batch in batches:
            for value in batch.column(0):
                own = terms(value.as_py())
                n_docs += bool(own)
                n_terms += len(own)
                found[[vocabulary[t] for t in vocabulary.keys() & set(own)]] += 1
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array([-2, -1, *seen.tolist()], pa.int64()),
                                          "n": pa.array([n_docs, n_terms, *found[seen].tolist()], pa.int64())})

    # One row for each term of the block and two more.
    counts = {r.term: r.n for r in _texts(docs, text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    queries.n_docs, queries.n_terms = counts.get(-2, 0), counts.get(-1, 0)
    queries.weights = np.array([floor(1000 * log((2 * queries.n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.vocabulary))], np.int64)
    return queries


def impacts(counts, size):
    """What a term adds to a score, before its weight, by its count in a document of this `size`."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * size)


class Searcher:
    """Keeps the `k` best documents of each query among those it is shown."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.best = [[] for _ in queries.ids]
        self.needed = list(queries.floors)
        self.lookups = np.concatenate(queries.members)
        self.starts = np.cumsum([0, *map(len, queries.members)])[:-1]
        self.hashes = np.fromiter(map(hash, queries.vocabulary), np.int64, len(queries.vocabulary))

    def bounds(self, counts: dict[bytes, int], size: int) -> np.ndarray:
        """For each query a score that the document does not exceed."""
        places = 1 << (PLACES * len(counts)).bit_length()
        largest = np.zeros(places, np.int64)
        np.maximum.at(largest, np.fromiter(map(hash, counts), np.int64, len(counts)) & (places - 1), np.fromiter(counts.values(), np.int64, len(counts)))
        by_term = self.queries.weights * impacts(largest, size)[self.hashes & (places - 1)]
        return np.add.reduceat(by_term[self.lookups], self.starts)

    def show(self, docs: list[tuple[int, bytes]]) -> None:
        """Search a block of documents, given as keys and texts."""
        vocabulary, weights = self.queries.vocabulary, self.queries.weights
        keys, found, sizes, bounds = [], [], [], []
        for key, text in docs:
            own = terms(text)
            if own:
                counts: dict[bytes, int] = {}
                for term in own:
                    counts[term] = counts.get(term, 0) + 1
                size = 50 + 50 * len(own) * self.queries.n_docs // self.queries.n_terms
                keys.append(key)
                sizes.append(size)
                bounds.append(self.bounds(counts, size))
                found.append({vocabulary[t]: counts[t] for t in vocabulary.keys() & counts.keys()})
        if not keys:
            return
        table = np.array(bounds)
        for q, members in enumerate(self.queries.members):
            column = table[:, q]
            promising = np.flatnonzero(column >= self.needed[q])
            for i in promising[np.argsort(-column[promising])].tolist():
                if column[i] < self.needed[q]:
                    break
                counts, size = found[i], sizes[i]
                score = sum(int(weights[t]) * impacts(counts[t], size) for t in members.tolist() if t in counts)
                if score >= self.needed[q]:
                    self._keep(q, (score, -keys[i]))

    def _keep(self, q: int, entry: tuple[int, int]) -> None:
        if len(self.best[q]) < self.k:
            heapq.heappush(self.best[q], entry)
        else:
            heapq.heappushpop(self.best[q], entry)
        if len(self.best[q]) == self.k:
            self.needed[q] = max(self.needed[q], self.best[q][0][0])


def best_documents(docs: DataFrame, queries: Queries, k: int, text: str, key: str) -> DataFrame:
    """query (its number in the block), rank, doc_id and score of each query's `k` best documents."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        searcher = Searcher(shared.value, k)
        for batch in batches:
            block, held = [], 0
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.append((doc, value.as_py()))
                held += len(block[-1][1])
                if held > 1_000_000:
                    searcher.show(block)
                    block, held = [], 0
            searcher.show(block)
        for q, best in enumerate(searcher.best):
            if best:
                yield pa.RecordBatch.from_pydict({"query": pa.array([q] * len(best), pa.int32()), "doc_id": pa.array([-d for _, d in best], pa.int64()),
                                                  "score": pa.array([s for s, _ in best], pa.int64())})

    def top(rows, *group):
        order = Window.partitionBy("query", *group).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _texts(docs, text, F.col(key).cast("long").alias("doc_id")).mapInArrow(search, "query int, doc_id long, score long")
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    return top(top(parts, "part")).select("query", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id",
           item_text: str = "text", item_key: str = "item_id", block: int = QUERY_BLOCK) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's `k` best documents, or all with
    a score above 0 if there are fewer. Equal scores are ranked by the smaller doc_id.

    Items are taken in blocks of `block` ids, each searched for in all documents. An
    item without terms, or whose terms no document holds, has no rows. Items of the same
    id count as one with the terms of all; so do items whose id is null. A null text has
    no terms. Documents that repeat an id are ranked one by one.
    """
    spark = docs.sparkSession
    kind = items.schema[item_key].dataType.simpleString()
    own = items.select(F.col(item_key).alias("item_id"), F.col(item_text).cast("binary").alias("text")).where(F.col("text").isNotNull())
    numbered = own.groupBy("item_id").agg(F.collect_list("text").alias("texts")).orderBy("item_id")
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for queries in _blocks(numbered, block):
        weigh(docs, queries, text)
        if not queries.n_terms:
            break
        queries.floors = [1] * len(queries.ids)
        probe = best_documents(docs.where(F.pmod(F.xxhash64(key), F.lit(PROBE)) == 0), queries, k, text, key)
        # At most one row for each query of the block.
        for row in probe.where(F.col("rank") == k).select("query", "score").collect():
            queries.floors[row.query] = row.score
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {kind}")
        out = out.unionByName(best_documents(docs, queries, k, text, key).join(F.broadcast(names), "query").drop("query"))
    return out


def _blocks(items: DataFrame, size: int):
    """Queries of `size` items at a time; only one block is held here."""
    vocabulary, ids, members = {}, [], []
    for row in items.toLocalIterator():
        own = dict.fromkeys(t for text in row.texts for t in terms(bytes(text)))
        if own:
            ids.append(row.item_id)
            members.append(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in own], np.int64))
        if len(ids) == size:
            yield Queries(ids, vocabulary, members)
            vocabulary, ids, members = {}, [], []
    if ids:
        yield Queries(ids, vocabulary, members)

"""Exact top-k search by distributed selection over score histograms.

All queries are scored against all candidates, block by block. Tasks return how
many scores fall in each bin; the bin that holds a query's kth score is refined
until it is one value wide. A last pass keeps the scores from that value on, and
ties go to the smaller key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.vectors import integers, matrix, pack, usable
from learnlog.runtime import materialize

# Bytes of vectors that one task holds of the queries, and that it meets of the candidates.
BLOCK_BYTES = 8 << 20
# Bound on the scores held at a time, and on the tasks of a pass.
SCORES, TASKS = 4_000_000, 10_000
# Only bins near the kth score are sent, so many of them cost no more than a few.
BINS = 1 << 16
# The score of a query with itself, which doesn't count.
NONE = -(1 << 62)


def top_k(vectors: DataFrame, is_query, k: int, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k best candidates of each query: query_id, rank (from 1), vec_id, score.

    Components become floor(scale x component) and a score is their integer inner
    product, exact below 2 ** 53. Rows that `is_query` (a condition) selects are
    queries; candidates are all rows with another key. Vectors that are null or empty
    or hold null or non-finite components take no part; all others have the same
    length. A query with fewer than k candidates gets all of them. Of rows that share
    a query's key, the one with the least vector asks.

    A pass moves the candidates once for each block of queries, and the queries once for
    each block of candidates. Blocks are as large as a task can hold, so that few are needed.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = materialize(vectors.where(usable(vector)).select(F.col(key).cast("long").alias("id"), whole.alias("v"), is_query.alias("query")), "vectors")
    n, norm, length = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))), F.max(F.size("v"))).first()
    asked = rows.where("query").groupBy("id").agg(F.min("v").alias("v"))
    most = max(1, BLOCK_BYTES // (8 * (length or 1)))
    # A table that few blocks hold is still spread over all cores.
    blocks = max(1, -(-n // most), min(-(-n // 1024), 2 * vectors.sparkSession.sparkContext.defaultParallelism))
    parts = max(1, -(-asked.count() // most))
    candidates = materialize(pack(rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")), ["block"], ["id"], "v"), "candidates")
    # A score is at most the product of both norms.
    reach = int((norm or 0.0) ** 2) + 1
    # Widths are powers of the number of bins, so a bin is refined into whole bins.
    width = 1
    while width * BINS < 2 * reach + 1:
        width *= BINS
    state = asked.select("id", F.lit(-reach).cast("long").alias("low"), F.lit(width).cast("long").alias("width"), F.lit(k).cast("long").alias("left"))
    own = ["id", "low", "width", "left"]

    def scored(state: DataFrame, run, kinds: str) -> DataFrame:
        """`run` on the scores of every block of queries with every block of candidates."""
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
        queries = pack(asked.join(state, "id").select(part, *own, "v"), ["part"], own, "v").withColumn("block", every(blocks)).withColumn("side", F.lit(0))
        met = candidates.withColumn("part", every(parts)).withColumn("side", F.lit(1))
        both = queries.unionByName(met, allowMissingColumns=True).withColumn("unit", F.col("part") * blocks + F.col("block"))
        tasks = min(blocks * parts, TASKS)

        def each(batches):
            at, held = None, []
            for r in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
                if r["unit"] != at:
                    at, held = r["unit"], []
                ids = integers(r["id"])
                found = matrix(r["v"], len(ids))
                if r["side"] == 0:
                    held.append((ids, found, *[integers(r[c])[:, None] for c in own[1:]]))
                    continue
                step = max(1, SCORES // len(ids))
                for asking in held:
                    for start in range(0, len(asking[0]), step):
                        q_ids, q_v, *bounds = [x[start: start + step] for x in asking]
                        scores = (q_v @ found.T).astype(np.int64)
                        scores[q_ids[:, None] == ids] = NONE
                        yield run(q_ids, ids, scores, *bounds)
        spread = both.repartitionById(tasks, F.pmod("unit", F.lit(tasks)).cast("int"))
        return spread.sortWithinPartitions("unit", "side").mapInArrow(each, kinds)

    def histogram(own, ids, scores, low, width, left):
        # Scores below a block's own kth can't hold the kth of all.
        scores = np.where(scores < low + width * BINS, scores, NONE)
        if scores.shape[1] > k:
            scores = np.partition(scores, -k, axis=1)[:, -k:]
        q, at = np.nonzero(scores >= low)
        bins, n = np.unique(q * BINS + ((scores - low) // width)[q, at], return_counts=True)
        return pa.RecordBatch.from_pydict({"id": own[bins // BINS], "bin": bins % BINS, "n": n})

    while True:
        counts = scored(state, histogram, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        ranked = counts.withColumn("above", F.sum("n").over(down) - F.col("n"))
        # The lowest bin that still has fewer than `left` scores above it holds the kth.
        kth = ranked.join(state, "id").where(F.col("above") < F.col("left")).groupBy("id").agg(
            F.min(F.struct("bin", "above")).alias("at"), F.first("low").alias("low"), F.first("left").alias("left"))
        state = materialize(kth.select("id", (F.col("low") + F.col("at.bin") * width).alias("low"), F.lit(max(1, width // BINS)).cast("long").alias("width"),
                                       (F.col("left") - F.col("at.above")).alias("left")), "kth")
        if width == 1:
            break
        width //= BINS

    def best(own, ids, scores, low, width, left):
        q, at = np.nonzero(scores >= low)
        order = np.lexsort((ids[at], -scores[q, at], q))
        q, at = q[order], at[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        q, at = q[first], at[first]
        return pa.RecordBatch.from_pydict({"query_id": own[q], "vec_id": ids[at], "score": scores[q, at]})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (scored(state, best, "query_id long, vec_id long, score long").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

"""Documents whose texts are equal but for white space, found against an index that
lasts from one batch of documents to the next.

The index is a table with one row for each distinct text ever seen: the digest of
the text without white space, and the id of the document that stays for it. It is
bucketed and sorted by digest, so a new batch is looked up by a sort-merge join that
moves only the batch; texts that are not in the index are appended to it.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.runtime import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A group that holds more than this part of all rows is looked up by a broadcast; there
# are fewer such groups than its inverse.
LARGE_GROUP = 1e-4


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """The name of the table over the index at `path`, which is created if it is not there.

    The number of buckets is fixed when the first batch is written: give the same one
    for later batches. Size it so that a bucket of the expected index fits one task.
    """
    name = f"digest_index_{zlib.crc32(path.encode()):08x}_{buckets}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, n_chars (code points of the text) and digest (of the text without white space)."""
    own = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.length(own).alias("n_chars"),
                       F.unhex(F.sha2(F.translate(own, WHITE_SPACE, ""), 256)).alias("digest"))


def deduplicate(docs: DataFrame, index: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every document keep_id, the document that stays for its text, group_size, the
    documents of `docs` with that text, kept, and digest; adds new texts to `index`.

    A text that an earlier batch brought stays with that batch's document. Of equal new
    texts, the longest before white space is dropped stays, then the smallest id. A null
    text counts as an empty one, and all texts without other characters are equal. Rows
    that repeat an id with the same text count one by one and are all kept or all dropped.
    A batch that is repeated, after a failure for example, gives the same rows again.
    """
    spark = docs.sparkSession
    prints = materialize(digests(docs, text, key), "digests")
    first = F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id"))
    groups = materialize(prints.groupBy("digest").agg(F.count("*").alias("group_size"), first["doc_id"].alias("keep_id")), "digest-groups")
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id").write.insertInto(index)

    found = materialize(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "digest-groups")
    large = F.col("group_size") > LARGE_GROUP * prints.count()
    common = F.broadcast(found.where(large))
    rows = prints.join(common, "digest").unionByName(
        prints.join(common.select("digest"), "digest", "left_anti").join(found.where(~large), "digest"))
    return rows.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def new_documents(docs: DataFrame, index: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that stay, with the columns of `docs`, one for each text that is new to the index."""
    kept = deduplicate(docs, index, text, key).where("kept").select(F.col("doc_id").alias(key))
    return docs.join(kept.distinct(), key, "left_semi").dropDuplicates([key])

"""The corpus operators as jobs over a folder of tables.

Each function takes the session and the folder that holds the tables as Parquet
and returns its result for every row. Tokenizer files are read from the folder
that TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm import (byte_bpe, embedding_dedup, exact_dedup, language, lexical_search, mixing, ngram_join, personal_data, quality,
                          token_counts, token_files, top_k, whitening)
from learnlog.llm.samples import fold
from learnlog.runtime import scratch_path
from learnlog.sources.tables import table_path

TOKEN_LIMIT = 4096
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the limit."""
    counts = token_counts.count_tokens(documents(spark, tables), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as packed token files, read them back, and return each
    document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, tables).select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    mixed = mixing.mix(documents(spark, tables).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find(documents(spark, tables).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(personal_data.joined("base"), 256).alias("base_sha256"), personal_data.joined("spans").alias("spans"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables)
    model = language.fit(docs.where(fold("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels")).where(fold("doc_id", 3) != 1)
    found = quality.score(docs, quality.fit(docs, labels))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_link_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return ngram_join.link_groups(documents(spark, tables))


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of the same label that point the same way."""
    return embedding_dedup.near_duplicates(spark.read.parquet(table_path(tables, "embeddings")))


def embedding_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k.top_k(spark.read.parquet(table_path(tables, "embeddings")), F.col("vec_id") % 20 == 0, 20)


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """The 32 strongest components of every embedding, whitened."""
    rows = spark.read.parquet(table_path(tables, "embeddings"))
    return whitening.whiten(rows, whitening.fit(rows))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.search(documents(spark, tables), spark.read.parquet(table_path(tables, "benchmark")))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays for its text, by a new index of all documents."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.open_index(spark, scratch_path(spark, "digest-index"), buckets)
    found = exact_dedup.deduplicate(documents(spark, tables), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

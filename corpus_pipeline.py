"""Turns a table of documents into token ids for training, in five stages.

Every stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. All but the last return the columns
of the documents they were given. `run` writes each stage's result as Parquet and
reads it again for the next one, so a lost executor never repeats earlier stages.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm import byte_bpe, language, mixing, ngram_join, personal_data
from learnlog.runtime import materialize
from learnlog.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those in which no language has half of them."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= 0.5)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that share most of their text, keep the one with the smallest id."""
    kept = ngram_join.link_groups(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    redacted = personal_data.redact(personal_data.find(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often as the mix takes it."""
    return mixing.mix(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The byte-level token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, one after another, over the documents table."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs

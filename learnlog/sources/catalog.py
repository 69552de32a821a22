"""The level catalog: every level entry listed by the export documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One export document: a JSON object with a `levels` array of {"guid": ...}.
EXPORT_DOCUMENT = T.StructType([
    T.StructField("levels", T.ArrayType(T.StructType([T.StructField("guid", T.StringType())]))),
])


def read_export_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Level catalog export documents stored as JSON files, one document per file.

    Files are read whole (multi-line JSON) against a declared schema, in
    fail-fast mode: a missing path or a file that is not valid JSON fails the
    job. Returns the columns of the level_exports table: export_name (the file
    name), exported_at (the file's modification time) and levels.
    """
    docs = (
        spark.read.schema(EXPORT_DOCUMENT)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(paths)
    )
    return docs.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("export_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        "levels",
    )


def load_level_catalog(exports: DataFrame) -> DataFrame:
    """One row per entry of every document's `levels` list, duplicates kept.

    Columns: export_name, position (0-based place in the document), level_id.
    A document whose list is null, or that holds an entry with a null guid, is
    malformed and makes the job fail when it runs.
    """
    checked = exports.select(
        "export_name",
        F.when(
            F.col("levels").isNull(),
            F.raise_error(F.concat(F.lit("malformed catalog document (null levels): "), F.col("export_name"))),
        )
        .otherwise(F.col("levels"))
        .alias("levels"),
    )
    entries = checked.select("export_name", F.posexplode("levels").alias("position", "entry"))
    guid = F.col("entry.guid")
    return entries.select(
        "export_name",
        F.col("position").cast("int").alias("position"),
        F.when(
            guid.isNull(),
            F.raise_error(F.concat(F.lit("malformed catalog document (null guid): "), F.col("export_name"))),
        )
        .otherwise(guid)
        .alias("level_id"),
    )


def catalog_size(catalog: DataFrame) -> DataFrame:
    """One row: entries (duplicates counted) and distinct_levels."""
    return catalog.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("level_id").alias("distinct_levels"),
    )

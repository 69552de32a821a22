"""Erasing one learner from stored tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlog.defaults import TENANTS
from learnlog.functions.actors import folded, folded_login
from learnlog.sinks.tables import replace_values

RECORD = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("removed", T.LongType()),
    T.StructField("spellings", T.LongType()),
    T.StructField("kept", T.LongType()),
])


@dataclass(frozen=True)
class Store:
    """A Parquet table partitioned by one column. `schema` includes that column, and
    `learner` names the column that holds actor ids or, with `emails`, account e-mails."""

    name: str
    path: str
    schema: T.StructType
    partition: str
    learner: str = "actor_id"
    emails: bool = False


def erase(spark: SparkSession, store: Store, login: str, tenants: Sequence[str] = TENANTS) -> tuple[str, int, int, int]:
    """Remove the learner's rows from the store, under any case, outer spaces and tenant.

    Returns the store's name, the number of rows removed, the number of different texts
    that named the learner there, and the number of rows kept. Only partitions that hold the
    learner are written again. A run that stops on the way is repeated: it then finds the rest.
    """
    rows = spark.read.schema(store.schema).parquet(store.path)
    named = F.col(store.learner)
    own = F.coalesce((folded(named) if store.emails else folded_login(named, tenants)) == folded(F.lit(login)), F.lit(False))
    # One row for each partition of the table.
    counts = rows.groupBy(store.partition).agg(F.count_if(own).alias("own"), F.count_if(~own).alias("others")).collect()
    touched = [r[0] for r in counts if r.own]
    spellings = 0
    if touched:
        affected = rows.where(F.col(store.partition).isin(touched))
        spellings = affected.where(own).select(named).distinct().count()
        replace_values(affected.where(~own), store.path, store.partition, touched)
    return store.name, sum(r.own for r in counts), spellings, sum(r.others for r in counts)


def erase_everywhere(spark: SparkSession, stores: Iterable[Store], login: str, tenants: Sequence[str] = TENANTS) -> DataFrame:
    """Erase the learner from every store. The record returned counts rows and names no one."""
    return spark.createDataFrame([erase(spark, store, login, tenants) for store in stores], RECORD).coalesce(1)

"""Bounded samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bound(rows: int, count: int) -> int:
    """The 64-bit number that the hashes of about `rows` out of `count` rows stay below."""
    return min(2**63 - 1, -(2**63) + 2**64 * rows // max(1, count))


def hash_of(key: str) -> Column:
    return F.xxhash64(F.col(key), F.lit("sample"))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows, chosen by a hash of the key; all rows if there are fewer."""
    count = df.count()
    return df if count <= rows else df.where(hash_of(key) < hash_bound(rows, count))


def sample_of_each(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About `rows` rows of each value of `group`, or all that it has; null values are left
    out. There is one bound for each value, so their number must be small."""
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    if not counts:
        return df.limit(0)
    bounds = F.create_map(*[F.lit(v) for r in counts for v in (r[0], hash_bound(rows, r[1]))])
    return df.where(hash_of(key) <= bounds[F.col(group)])


def fold(key: str, folds: int):
    """The fold of a row: the CRC-32 of its key as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds

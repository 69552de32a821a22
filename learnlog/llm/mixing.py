"""Mixing the sources of a corpus to target weights.

Every document gets a random place within its source, by a hash of its key. Each
source then repeats its documents as whole epochs, and takes the rest of its
budget from the front of that order, up to the document where the running word
count reaches it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# A source's order is cut into this many slices; running sums go over the slices'
# totals first and then within each slice, so no task sorts a whole source.
SLICES = 1024


def targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """The words each source should give: source, source_size, target.

    Sources by code point, null last, weigh 1, 2, 3 and so on in turn, and share
    the size of the corpus by weight. No source gives more than `cap` times its
    size; what it can't give goes to the others by weight. `sizes` has one row for
    each source (source, source_size).
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", (rank - 1) % 3 + 1)
    # The first to reach its cap is the one with the least size for its weight. `level`
    # is the words each unit of weight gets if all before are capped and no other.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    fits = F.col("level") * F.col("weight") <= cap * F.col("source_size")
    return (weighed.withColumn("level", level)
            .withColumn("shared", F.min(F.when(fits, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(cap * F.col("source_size"), F.col("shared") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, cap: float = 3.0, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """`docs` with the columns size (words of the text, 0 for null), source_size,
    target, copies (how often the mix takes the document) and taken (copies x size).

    Columns of `docs` with these names are replaced. The order depends on the key
    alone, so reruns agree; repeated rows are taken separately. An empty text has
    nothing to take. Documents are never cut, so a source's words come as near to
    its target as the document at the cut allows.
    """
    made = ("size", "source_size", "target", "copies", "taken")
    place = F.xxhash64(F.col(key), F.lit("mix"))
    sized = docs.drop(*made).select(
        "*", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("_place"), F.pmod(F.shiftrightunsigned(place, 32), F.lit(SLICES)).alias("_slice"))
    slices = sized.groupBy(F.col(source).alias("source"), "_slice").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    budget = targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), cap)
    starts = slices.select(F.col("source").alias("_source"), F.col("_slice").alias("_of"), F.coalesce(F.sum("words").over(running), F.lit(0)).alias("_start"))
    plan = (starts.join(budget, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy(source, "_slice").orderBy("_place", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.col("_within"), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_epochs") * F.col("source_size")
    # The document at the cut is taken if more than half of it fits.
    copies = F.col("_epochs") + F.when((F.col("size") > 0) & (before + F.col("size") / 2 < rest), 1).otherwise(0)
    return (sized.withColumn("_within", F.sum("size").over(within))
            .join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of")))
            .withColumn("_epochs", epochs).withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))
            .select(*docs.drop(*made).columns, *made))

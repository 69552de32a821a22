"""The orders in which many learners come to master rules."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlog.defaults import SCAN_BUCKET_MS
from learnlog.operators.mastery import mastery_times
from learnlog.runtime import remove_stage, stage

SEQUENCES = T.StructType([
    T.StructField("rules", T.ArrayType(T.StringType())),
    T.StructField("learners", T.LongType()),
    T.StructField("share", T.DoubleType()),
])


def mastered_in_order(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per actor who mastered any rule: `sequence`, the rules in the order of mastery, those
    of the same millisecond together. Of several levels, the earliest mastery counts.

    A row grows with the rules of the curriculum, never with the actor's answers.
    """
    times = mastery_times(answers, bucket_ms).groupBy("actor_id", "rule_id").agg(F.min("learned_ms").alias("at"))
    together = times.groupBy("actor_id", "at").agg(F.sort_array(F.collect_list("rule_id")).alias("rules"))
    steps = together.groupBy("actor_id").agg(F.sort_array(F.collect_list(F.struct("at", "rules"))).alias("steps"))
    return steps.select("actor_id", F.col("steps.rules").alias("sequence"))


def rule_mastery_order(answers: DataFrame, min_learners: int = 5, min_percent: int = 2, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Every sequence of rules that at least `min_learners` actors, and `min_percent` of those
    who mastered any rule, mastered one strictly after the other, whatever came in between.

    learners is the number of actors who follow the sequence, share their part of the actors
    who mastered any rule. Sequences have any length. Their number can grow exponentially
    with the rules that many learners master in one order, so lower the bounds with care.
    """
    spark = answers.sparkSession
    orders, folder = stage(mastered_in_order(answers, bucket_ms), "mastery_order")
    try:
        actors, longest = orders.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
        needed = max(min_learners, -(-actors * min_percent // 100), 1)
        if needed > actors:
            return spark.createDataFrame([], SEQUENCES)
        # Half an actor below the bound, so that rounding a share never moves it.
        miner = PrefixSpan(minSupport=(needed - 0.5) / actors, maxPatternLength=longest, sequenceCol="sequence")
        found = miner.findFrequentSequentialPatterns(orders)
        # A step of several rules means that they were mastered at the same moment.
        in_order = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
        rows = in_order.select(F.flatten("sequence").alias("rules"), F.col("freq").alias("learners"), (F.col("freq") / actors).alias("share"))
        return stage(rows, "rule_order")[0]
    finally:
        remove_stage(spark, folder)

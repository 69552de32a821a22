"""Answer histories and rule mastery.

Within one (actor, level, rule), answers that share a timestamp collapse to
the one with the greatest seq. The automaton (see `learnlog.functions.mastery`)
is evaluated in its run form: every answer gets the number k of wrong answers
before it from a skew-safe running count, right answers are counted per k, and
the verdict, final box and error count follow from those counts. Nothing
collects a history into one row, so a very long history is still spread over
many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS, SCAN_BUCKET_MS
from learnlog.functions.mastery import LAST, LONGEST_RUN, NEVER, box_after_run, run_needed
from learnlog.operators import ordered
from learnlog.operators.progress import level_summary

_RULE = ["actor_id", "level_id", "rule_id"]


def deduped_answers(answers: DataFrame, *extra_keys: str) -> DataFrame:
    """One answer per (actor, level, rule, ts_ms): the one with the greatest seq."""
    return answers.groupBy(*_RULE, *extra_keys, "ts_ms").agg(F.max_by("correct", "seq").alias("correct"))


def answer_history(answers: DataFrame) -> DataFrame:
    """Time-sorted array of (ts_ms, correct) per (actor, level, rule).

    This output holds a whole history in one row by definition; the mastery
    operators below do not depend on it.
    """
    d = deduped_answers(answers)
    return d.groupBy(*_RULE).agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", "correct"))).alias("answers")
    )


def rule_mastery(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """final_box, errors and learned per (actor, level, rule)."""
    return mastery_from_runs(run_counts(_with_wrongs_before(answers, bucket_ms), ["k"]))


def _with_wrongs_before(answers: DataFrame, bucket_ms: int, gap: str | None = None) -> DataFrame:
    """The answers of each history, one per timestamp, with k, the wrong ones before each,
    and, with `gap`, a column of that name: the time since the answer before."""
    # Partition by (actor, level, rule, bucket) first: the per-timestamp
    # deduplication, the running count and the run counts then share one exchange.
    bucketed = ordered.with_bucket(answers.select(*_RULE, "ts_ms", "seq", "correct"), _RULE, "ts_ms", bucket_ms)
    d = deduped_answers(bucketed, ordered.BUCKET)
    wrong = F.when(F.col("correct"), F.lit(0)).otherwise(F.lit(1))
    d = ordered.running_sum(d, _RULE, "ts_ms", [], wrong, "_wrong_upto", gap)
    return d.withColumn("k", F.col("_wrong_upto") - wrong)


def mastery_times(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """learned_ms per (actor, level, rule): the time of the answer that first reaches the
    last box. Histories that never reach it are absent."""
    return rule_times(answers, bucket_ms).where("learned_ms is not null").select(*_RULE, "learned_ms")


def rule_times(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """met_ms and learned_ms per (actor, level, rule): the time of the first answer, and of
    the one that first reaches the last box, NULL when none does.

    The answers are moved and sorted once. Each time bucket of a history leaves one row,
    which says when the rule is learned there, whatever the earlier buckets hold.
    """
    bucketed = ordered.with_bucket(answers.select(*_RULE, "ts_ms", "seq", "correct"), _RULE, "ts_ms", bucket_ms)
    inside = Window.partitionBy(*_RULE, ordered.BUCKET).orderBy("ts_ms", "seq")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of answers that share a timestamp, the one with the greatest seq is the last.
    d = bucketed.withColumn("next_ms", F.lead("ts_ms").over(inside)).where("next_ms is null or next_ms > ts_ms")
    right = F.when(F.col("seq").isNotNull() & F.col("correct"), F.lit(1)).otherwise(F.lit(0))
    d = d.withColumn("right", right).withColumns({"rights": F.sum("right").over(upto), "wrongs": F.sum(1 - F.col("right")).over(upto)})
    # The place of a right answer in its run, as far as the run lies in the bucket; 0 for a wrong one.
    before_run = F.max(F.when(F.col("right") == 0, F.col("rights"))).over(upto)
    d = d.withColumn("place", F.col("rights") - F.coalesce(before_run, F.lit(0)))

    def first_time(condition):
        return F.min(F.when(condition, F.col("ts_ms"))).over(upto)

    # A run that may have begun earlier: the times of its first right answers here.
    begun = [first_time((F.col("wrongs") == 0) & (F.col("place") == n + 1)) for n in range(LONGEST_RUN)]
    # Runs that begin here: when one is long enough, by the number of wrong answers in earlier buckets.
    own = [first_time((F.col("wrongs") > 0) & (F.col("place") == run_needed(F.col("wrongs") + n))) for n in range(LONGEST_RUN)]
    d = d.withColumns({"met_ms": F.min("ts_ms").over(upto), "begun": F.array_compact(F.array(*begun)), "own": F.array(*own)})
    # The last answer of a bucket has the figures of all of it.
    return _times_from_buckets(d.where("next_ms is null").select(
        *_RULE, ordered.BUCKET, "met_ms", "rights", "wrongs", "place", "begun", F.when(F.col("wrongs") > 0, F.col("own")).alias("own")))


def _times_from_buckets(buckets: DataFrame) -> DataFrame:
    """The times of each history from the bucket rows of `rule_times`."""
    by_bucket = Window.partitionBy(*_RULE).orderBy(ordered.BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    b = buckets.withColumn("rights_upto", F.sum("rights").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before_run = F.max(F.when(F.col("wrongs") > 0, F.col("rights_upto") - F.col("place"))).over(earlier)
    b = b.withColumn("k", F.coalesce(F.sum("wrongs").over(earlier), F.lit(0))).withColumn(
        "run", F.col("rights_upto") - F.col("rights") - F.coalesce(before_run, F.lit(0)))
    learned = F.least(F.get("begun", (run_needed(F.col("k")) - F.col("run") - 1).cast("int")),
                      F.get("own", F.least(F.col("k"), F.lit(LONGEST_RUN - 1)).cast("int")))
    return b.select(*_RULE, "met_ms", learned.alias("learned_ms")).groupBy(*_RULE).agg(
        F.min("met_ms").alias("met_ms"), F.min("learned_ms").alias("learned_ms"))


def run_counts(answers: DataFrame, run_keys: list[str]) -> DataFrame:
    """Right and wrong answers per (actor, level, rule, *run_keys)."""
    return answers.groupBy(*_RULE, *run_keys).agg(
        F.count_if(F.col("correct")).alias("rights"),
        F.count_if(~F.col("correct")).alias("wrongs"),
    )


def mastery_from_runs(runs: DataFrame) -> DataFrame:
    """final_box, errors and learned from the run table (actor, level, rule, k, rights, wrongs).

    k is the number of wrong answers before a run. The rule is learned at the
    first run long enough for its k; otherwise the automaton ends after the last
    run (k = all wrong answers), or in ERROR when no right answer follows the
    last wrong one.
    """
    per_rule = runs.groupBy(*_RULE).agg(
        F.sum("wrongs").alias("_w"),
        F.min(F.when(F.col("rights") >= run_needed(F.col("k")), F.col("k"))).alias("_learned_at"),
        F.coalesce(F.max(F.when(F.col("wrongs") == 0, F.col("rights"))), F.lit(0)).alias("_tail"),
    )
    learned = F.col("_learned_at").isNotNull()
    return per_rule.select(
        *_RULE,
        F.when(learned, F.lit(LAST)).otherwise(box_after_run(F.col("_w"), F.col("_tail"))).cast("int").alias("final_box"),
        F.when(learned, F.col("_learned_at")).otherwise(F.col("_w")).cast("int").alias("errors"),
        learned.alias("learned"),
    )


def local_runs(answers: DataFrame, bucket_ms: int) -> DataFrame:
    """Run counts of each (actor, level, rule, time bucket) counted inside the bucket.

    k_local is the number of wrong answers before a run within its bucket.
    Adding the wrong answers of the earlier buckets (`runs_from_local`) turns
    it into the rule's k, and a run that continues across a bucket boundary
    gets the same k on both sides, so stored local counts can be re-added when
    only some buckets change.
    """
    b = answers.select(*_RULE, "ts_ms", "seq", "correct").withColumn(
        "bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms))
    ).repartition(*_RULE, "bucket")
    d = deduped_answers(b, "bucket")
    wrong = F.when(F.col("correct"), F.lit(0)).otherwise(F.lit(1))
    inside = Window.partitionBy(*_RULE, "bucket").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("k_local", F.coalesce(F.sum(wrong).over(inside), F.lit(0)))
    return run_counts(d, ["bucket", "k_local"])


def runs_from_local(local: DataFrame) -> DataFrame:
    """The run table of whole histories from their per-bucket local run counts.

    The per-history scan runs over buckets, at most (time span / bucket width)
    rows per history, never over answers.
    """
    per_bucket = local.groupBy(*_RULE, "bucket").agg(F.sum("wrongs").alias("_bucket_wrongs"))
    earlier = Window.partitionBy(*_RULE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *_RULE, "bucket", F.coalesce(F.sum("_bucket_wrongs").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = local.join(offsets, [*_RULE, "bucket"]).withColumn("k", F.col("_offset") + F.col("k_local"))
    return placed.groupBy(*_RULE, "k").agg(F.sum("rights").alias("rights"), F.sum("wrongs").alias("wrongs"))


def rule_verdicts(mastery: DataFrame, levels: DataFrame) -> DataFrame:
    """Per (actor, rule): the verdict of the level the actor started last.

    `levels` holds (actor_id, level_id, first_ms). Ties on first_ms go to the
    greatest level_id. Also returns the number of levels and of learned levels.
    """
    m = mastery.join(levels.select("actor_id", "level_id", "first_ms"), ["actor_id", "level_id"])
    return m.groupBy("actor_id", "rule_id").agg(
        F.count(F.lit(1)).alias("levels"),
        F.count_if("learned").alias("learned_levels"),
        F.max_by("learned", F.struct("first_ms", "level_id")).alias("counted_as"),
    )


def rule_counts_from(mastery: DataFrame, levels: DataFrame) -> DataFrame:
    v = rule_verdicts(mastery, levels)
    return v.groupBy("actor_id").agg(
        F.count_if("counted_as").alias("known_rules"), F.count(F.lit(1)).alias("total_rules")
    )


def rule_counts(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Distinct rules attempted and mastered per actor."""
    return rule_counts_from(rule_mastery(answers, bucket_ms), level_summary(answers))


def rule_level_conflicts(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """(actor, rule) pairs answered in several levels whose verdicts disagree."""
    v = rule_verdicts(rule_mastery(answers, bucket_ms), level_summary(answers))
    return v.where((F.col("levels") >= 2) & (F.col("learned_levels") > 0) & (F.col("learned_levels") < F.col("levels")))


def rule_mastery_rates(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per (level, rule): actors with a history, how many learned it, and the share."""
    m = rule_mastery(answers, bucket_ms)
    agg = m.groupBy("level_id", "rule_id").agg(
        F.count(F.lit(1)).alias("actors"), F.count_if("learned").alias("learned_actors")
    )
    return agg.withColumn("learned_share", F.col("learned_actors") / F.col("actors"))


def boxes_before(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Every answer of each history, one per timestamp, with box, the box that the answers
    before it lead to, and gap_ms, the time since the answer before it (NULL for the first)."""
    d = _with_wrongs_before(answers, bucket_ms, "gap_ms").select(*_RULE, ordered.BUCKET, "ts_ms", "correct", "k", "gap_ms")
    d = ordered.running_sum(d, [*_RULE, "k"], "ts_ms", [], F.lit(1), "place")
    # The place in a run of right answers tells where the rule is learned.
    learns = (F.col("correct") & (F.col("place") == run_needed(F.col("k")))).cast("int")
    d = ordered.running_sum(d.withColumn("learns", learns), _RULE, "ts_ms", [], "learns", "learned_upto")
    box = (F.when(F.col("gap_ms").isNull(), NEVER).when(F.col("learned_upto") > F.col("learns"), LAST)
           .otherwise(box_after_run(F.col("k"), F.col("place") - 1)))
    return d.select(*_RULE, "ts_ms", "correct", box.cast("int").alias("box"), "gap_ms")


def mastery_recall(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """How often learners answer right, by mastery box and whole days since the answer before.

    answers, learners and right_share per (box, pause_days). pause_days is NULL for first
    answers, which are the ones in box 0. A rule practised in two levels has two histories.
    """
    pause = F.floor(F.col("gap_ms") / F.lit(DAY_MS)).alias("pause_days")
    per_actor = boxes_before(answers, bucket_ms).groupBy("box", pause, "actor_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("correct").alias("rights"))
    return per_actor.groupBy("box", "pause_days").agg(
        F.sum("answers").alias("answers"), F.count(F.lit(1)).alias("learners"), (F.sum("rights") / F.sum("answers")).alias("right_share"))

"""How likely learners are to stay away for the next weeks.

The model learns from the past: at several earlier cut-offs it looks at each learner's
weeks before, and whether the learner came back in the weeks after. Nothing later
than the cut-off asked for is read.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS
from learnlog.functions.days import day_start_ms
from learnlog.runtime import materialize

LOOK_BACK_DAYS, LOOK_AHEAD_DAYS = 28, 14
# Weeks between the cut-offs that the model learns from, and their number.
LEARNING_CUTOFFS = 4
HABITS = ["away_days", "log_away", "days_7", "days_14", "days_28", "log_answers", "right_share", "span_days"]


def habits(answers: DataFrame, cutoff: datetime.date) -> DataFrame:
    """One row per actor and cut-off before which the actor was active: the habits of the
    28 days before it, and `away`, whether no answer followed in the 14 days from it on.

    `before` is the number of days from that cut-off to the given one. At 0, which is the
    given cut-off itself, `away` means nothing, for no later answer is read.
    """
    end = day_start_ms(cutoff, "UTC")
    cuts = [0, *[LOOK_AHEAD_DAYS + 7 * n for n in range(LEARNING_CUTOFFS)]]
    first = end - (cuts[-1] + LOOK_BACK_DAYS) * DAY_MS
    recent = answers.where((F.col("ts_ms") >= first) & (F.col("ts_ms") < end))
    # Days until the cut-off: 0 is the last day before it.
    daily = recent.groupBy("actor_id", F.floor((F.lit(end - 1) - F.col("ts_ms")) / F.lit(DAY_MS)).alias("ago")).agg(
        F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("answers"), F.count_if("correct").alias("rights"))
    seen = daily.withColumn("before", F.explode(F.array(*[F.lit(c).cast("bigint") for c in cuts]))).withColumn("ago", F.col("ago") - F.col("before"))
    seen = seen.where(F.col("ago").between(-LOOK_AHEAD_DAYS, LOOK_BACK_DAYS - 1))
    past = F.col("ago") >= 0
    sums = seen.groupBy("actor_id", "before").agg(
        (F.count_if(~past) == 0).cast("int").alias("away"),
        F.max(F.when(past, F.col("last_ms"))).alias("last_ms"),
        *[F.count_if(past & (F.col("ago") < n)).alias(f"days_{n}") for n in (7, 14, 28)],
        F.sum(F.when(past, F.col("answers"))).alias("answers"), F.sum(F.when(past, F.col("rights"))).alias("rights"),
        F.max("ago").alias("span_days"),
    ).where("days_28 > 0")
    away_days = (F.lit(end) - F.col("before") * F.lit(DAY_MS) - F.col("last_ms")) / F.lit(DAY_MS)
    return (sums.withColumn("away_days", away_days).withColumn("log_away", F.log1p("away_days"))
            .withColumn("log_answers", F.log1p("answers")).withColumn("right_share", F.col("rights") / F.col("answers"))
            .select("actor_id", "before", "away", *HABITS))


def learner_dropout_risk(answers: DataFrame, cutoff: datetime.date) -> DataFrame:
    """risk, from 0 to 1, per actor with an answer in the 28 days before the cut-off: the chance
    that none follows in the 14 days from its UTC midnight on.

    Where earlier cut-offs show only learners who stayed, only ones who left, or none at all,
    every actor gets the share that these few suggest.
    """
    rows = materialize(habits(answers, cutoff), "habits")
    past, now = rows.where("before > 0"), rows.where("before = 0")
    seen, away = past.agg(F.count(F.lit(1)), F.count_if(F.col("away") == 1)).first()
    if not 0 < away < seen:
        return now.select("actor_id", F.lit((away + 1) / (seen + 2)).alias("risk"))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(past)
    model = LogisticRegression(featuresCol="habits", labelCol="away", regParam=0.001).fit(vectors)
    # The fitted model refers to the session, which can't be sent to tasks once it has
    # observed a metric. So only the weights go into the plan.
    odds = F.lit(model.intercept)
    for name, weight in zip(HABITS, model.coefficients):
        odds = odds + F.col(name) * F.lit(float(weight))
    return now.select("actor_id", (1 - 1 / (1 + F.exp(odds))).alias("risk"))

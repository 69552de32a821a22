"""How hard exercises are, allowing for the strength of the learners who tried them.

The chance that actor i answers exercise j right at the first attempt is modelled as
s(c + a_i - d_j) with s(x) = 1 / (1 + exp(-x)). The fit maximizes the log-likelihood
less half the sum of all squared a_i and d_j.

The answers depend on c and d_j only by their difference, the ease of exercise j. The
fit looks for these, as the best c is their mean: with c on its own, c and all d_j could
move together at almost no cost, and the more answers, the more steps the fit would take.

Exercises belong to a curriculum, so there are few of them beside learners: their eases
are held by the driver and sent to the tasks. For given eases, each a_i depends on the
actor's own answers only. A task finds it and returns, per exercise, the slope and the
curvature of the objective; the driver then takes a quasi-Newton step. Each step
reads the first answers once, at most one per actor and exercise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.runtime import remove_stage, stage

# The fit ends when no derivative of the objective exceeds this share of a single answer.
GRADIENT = 1e-8
MAX_STEPS = 500
MEMORY = 20


def first_answers(answers: DataFrame) -> DataFrame:
    """The first answer of each actor to each exercise; of several at the same
    millisecond, the one with the greatest seq."""
    order = F.struct("ts_ms", (-F.col("seq")).alias("later"))
    return answers.groupBy("actor_id", "exercise_id").agg(F.min_by("correct", order).alias("correct"))


def strengths(actor: np.ndarray, others: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The best a_i for each actor, numbered from 0, given the ease of the exercise for each of its answers.

    The derivative falls steadily, so Newton steps are kept inside a shrinking bracket."""
    n = actor.max() + 1
    answered = np.bincount(actor, minlength=n)
    low, high, a = -1.0 * answered, 1.0 * answered, np.zeros(n)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(others + a[actor], -700, 700)))
        slope = np.bincount(actor, right - p, n) - a
        low, high = np.where(slope > 0, a, low), np.where(slope < 0, a, high)
        step = a + slope / (1 + np.bincount(actor, p * (1 - p), n))
        following = np.where((step > low) & (step < high), step, (low + high) / 2)
        following = np.where(slope == 0, a, following)
        if np.abs(following - a).max() < 1e-13 * (1 + np.abs(a).max()):
            return following
        a = following
    return a


def evaluate(learners: DataFrame, ease: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The negated objective at the given eases with the best c and a_i, its gradient, and
    its curvature along each ease for fixed c and a_i."""
    shared = learners.sparkSession.sparkContext.broadcast(ease)
    size = len(ease)

    def run(batches):
        value, slope, curvature = 0.0, np.zeros(size), np.zeros(size)
        for batch in batches:
            lists = batch.column(0)
            marks = lists.flatten().to_numpy(zero_copy_only=False)
            # An answer is the exercise's number, doubled, plus 1 if it is right.
            exercise, right = marks >> 1, (marks & 1).astype(float)
            actor = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            others = shared.value[exercise]
            a = strengths(actor, others, right)
            x = others + a[actor]
            p = 1 / (1 + np.exp(-np.clip(x, -700, 700)))
            value += np.logaddexp(0, x).sum() - right @ x + a @ a / 2
            slope += np.bincount(exercise, p - right, size)
            curvature += np.bincount(exercise, p * (1 - p), size)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(-1, size), pa.int32()), "v": pa.array([value, *slope]),
                                          "w": pa.array([0.0, *curvature])})

    # One row for each exercise and one more.
    rows = learners.mapInArrow(run, "i int, v double, w double").groupBy("i").agg(F.sum("v").alias("v"), F.sum("w").alias("w")).collect()
    shared.unpersist()
    found = np.array([(r.v, r.w) for r in sorted(rows)])
    d = ease.mean() - ease
    return found[0, 0] + d @ d / 2, found[1:, 0] - d, found[1:, 1] + 1


def minimize(objective, start: np.ndarray) -> np.ndarray:
    """The lowest point of a smooth convex function by quasi-Newton steps that remember the
    last MEMORY changes of the gradient. `objective` returns the value, the gradient and an
    estimate of the curvature per coordinate, which sets the scale of the next step."""
    point, (value, gradient, scale) = start, objective(start)
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < GRADIENT:
            return point
        direction, weights = -gradient, []
        for s, y in reversed(changes):
            weights.append(s @ direction / (s @ y))
            direction = direction - weights[-1] * y
        direction = direction / scale
        for (s, y), w in zip(changes, reversed(weights)):
            direction = direction + s * (w - y @ direction / (s @ y))
        length, slope = 1.0, gradient @ direction
        while True:
            new = point + length * direction
            new_value, new_gradient, new_scale = objective(new)
            # Close to the end, rounding hides changes of the value: the slope decides there.
            if new_value <= value + 1e-4 * length * slope or abs(new_gradient @ direction) <= 0.9 * abs(slope) and new_value <= value + 1e-10 * abs(value):
                break
            length /= 2
            if length < 1e-10:
                return point
        if (new - point) @ (new_gradient - gradient) > 0:
            changes = [*changes[1 - MEMORY:], (new - point, new_gradient - gradient)]
        point, value, gradient, scale = new, new_value, new_gradient, new_scale
    raise ArithmeticError(f"no maximum after {MAX_STEPS} steps")


def first_guess(tried: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each exercise's ease if its learners were all average: its share of right answers,
    drawn towards the overall share by one answer."""
    share = (right + right.sum() / tried.sum()) / (tried + 1)
    return np.log(share / (1 - share))


def exercise_difficulty(answers: DataFrame) -> DataFrame:
    """Per exercise: learners (actors who tried it), right_share of their first answers,
    and expected_share, the chance of an average learner to answer it right.

    When all first answers are right, or all are wrong, no best fit exists and
    expected_share equals right_share.
    """
    spark = answers.sparkSession
    first, folder = stage(first_answers(answers), "first_answers")
    try:
        per_exercise = first.groupBy("exercise_id").agg(F.count("*").alias("learners"), F.count_if("correct").alias("right"))
        # One row for each exercise of the curriculum.
        found = sorted(per_exercise.collect())
        tried, right = (np.array([r[i] for r in found], float) for i in (1, 2))
        expected = right / np.maximum(tried, 1)
        if 0 < right.sum() < tried.sum():
            numbers = spark.createDataFrame([(r.exercise_id, i) for i, r in enumerate(found)], "exercise_id string, number int")
            marked = first.join(F.broadcast(numbers), "exercise_id").select(
                "actor_id", (F.col("number") * 2 + F.col("correct").cast("int")).alias("mark"))
            learners, packed = stage(marked.groupBy("actor_id").agg(F.sort_array(F.collect_list("mark")).alias("marks")).select("marks"), "learners")
            try:
                best = minimize(lambda ease: evaluate(learners, ease), first_guess(tried, right))
                expected = 1 / (1 + np.exp(-best))
            finally:
                remove_stage(spark, packed)
    finally:
        remove_stage(spark, folder)
    rows = [(r.exercise_id, r.learners, r.right / r.learners, float(e)) for r, e in zip(found, expected)]
    return spark.createDataFrame(rows, "exercise_id string, learners bigint, right_share double, expected_share double")

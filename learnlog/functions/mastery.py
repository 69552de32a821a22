"""The rule-mastery automaton.

Answers to one rule are read in time order through eight boxes: NEVER=0,
ERROR=1, ONE=2, TWO=3, THREE=4, FOUR=5, FIVE=6, LAST=7, starting in NEVER with
no errors. In LAST nothing changes any more; a wrong answer goes to ERROR and
counts an error; a right answer goes from NEVER to FOUR, from ERROR to box
max(2, 7 - errors), and otherwise one box up. A rule is learned in LAST.

Two equivalent forms are provided:

* `fold_answers` runs the automaton over a sorted answer array with the SQL
  higher-order function `aggregate`. It needs the whole history in one row.
* The run form used by the distributed operator: right answers that have the
  same number k of wrong answers before them form one unbroken run, and the
  rule is learned as soon as a run reaches `run_needed(k)` answers. It needs
  only counts per (history, k), which Spark aggregates in parallel.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER, ERROR, ONE, TWO, THREE, FOUR, FIVE, LAST = range(8)
# The most right answers in a row that any number of errors asks for.
LONGEST_RUN = 6


def run_needed(k: Column) -> Column:
    """Right answers in a row that reach LAST after k wrong answers: 3 with no
    error, then 2, 3, 4, 5 and 6 from five errors on."""
    return F.when(k == 0, F.lit(3)).otherwise(F.least(k + 1, F.lit(LONGEST_RUN)))


def box_after_run(errors: Column, run_length: Column) -> Column:
    """Box reached by a run of right answers that has not reached LAST.

    A run of length 0 after an error leaves the automaton in ERROR.
    """
    first = F.when(errors == 0, F.lit(FOUR)).otherwise(F.greatest(F.lit(ONE), F.lit(LAST) - errors))
    return F.when(run_length == 0, F.lit(ERROR)).otherwise(first + run_length - 1)


def fold_answers(answers: Column) -> Column:
    """Final struct<box:int, errors:int> of the automaton over a time-sorted
    array<struct<ts_ms, correct>>."""
    init = F.struct(F.lit(NEVER).alias("box"), F.lit(0).alias("errors"))

    def step(acc, x):
        box, errors = acc["box"], acc["errors"]
        nxt = (
            F.when(box == LAST, box)
            .when(~x["correct"], F.lit(ERROR))
            .when(box == NEVER, F.lit(FOUR))
            .when(box == ERROR, F.greatest(F.lit(ONE), F.lit(LAST) - errors))
            .otherwise(F.least(box + 1, F.lit(LAST)))
        )
        err = F.when((box != LAST) & ~x["correct"], errors + 1).otherwise(errors)
        return F.struct(nxt.alias("box"), err.alias("errors"))

    return F.aggregate(answers, init, step)

"""From the raw answer log to canonical answers and a quarantine of rejects.

A row is valid when `levelguid` is set and the payload is a JSON object with
`ruleId` and `exerciseId` as strings, `correct` as a boolean and `timestamp`
as an integer, none of them null; `progress` may be absent, null or any
number. Everything else is rejected with one reason.

Each payload is parsed once per row. The rows to keep are emitted by a
generator (`inline` over an array of zero or one row) rather than by a filter,
so the parse is never duplicated into a filter condition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog import schema
from learnlog.functions import payload

STRICT = "strict"
QUARANTINE = "quarantine"

_ANSWER_STRUCT = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.ANSWERS.fields) + ">"
_REJECT_STRUCT = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.REJECTS.fields) + ">"


def _keys() -> list[Column]:
    return [
        F.col("id").alias("seq"),
        F.col("guid").alias("event_id"),
        F.col("actorguid").alias("actor_id"),
        F.col("levelguid").alias("level_id"),
    ]


def _rows(log: DataFrame, pick) -> DataFrame:
    """Inline the array of structs that `pick(doc, types, reason)` builds per log row."""
    raw = F.col("interaction")

    def body(doc, types):
        reason = payload.reject_reason(raw, doc, types, F.col("levelguid"))
        return pick(doc, types, reason)

    return log.select(F.inline(payload.bind_payload(raw, body)))


def _answer(doc, types) -> Column:
    return F.struct(*_keys(), *payload.typed_fields(doc, types))


def parse_interactions(log: DataFrame) -> DataFrame:
    """Every log row with its payload read leniently; unreadable fields are NULL.

    Nothing is rejected: a field is NULL when the payload is not a JSON object
    or when the field is absent, null or of another JSON type.
    """
    return _rows(log, lambda doc, types, reason: F.array(_answer(doc, types)))


def judged(log: DataFrame) -> DataFrame:
    """Every log row with the canonical columns, the raw payload and a `reason`
    that is NULL for a valid answer."""
    return _rows(
        log,
        lambda doc, types, reason: F.array(
            F.struct(*_keys(), *payload.typed_fields(doc, types), F.col("interaction").alias("raw"), reason.alias("reason"))
        ),
    )


def validate_interactions(log: DataFrame) -> DataFrame:
    """Every log row that is not a valid answer, with its reason."""
    def pick(doc, types, reason):
        reject = F.struct(*_keys(), F.col("interaction").alias("raw"), reason.alias("reason"))
        return F.when(reason.isNotNull(), F.array(reject)).otherwise(F.array().cast(f"array<{_REJECT_STRUCT}>"))

    return _rows(log, pick)


def canonical_answers(log: DataFrame, mode: str = STRICT) -> DataFrame:
    """Valid answers of the raw log.

    In strict mode the first invalid row makes the job fail when it runs; in
    quarantine mode invalid rows are left out (`validate_interactions` lists them).
    """
    if mode not in (STRICT, QUARANTINE):
        raise ValueError(f"unknown validation mode {mode!r}")

    def pick(doc, types, reason):
        keep = F.array(_answer(doc, types))
        if mode == STRICT:
            fail = F.raise_error(F.concat(F.lit("invalid answer log row id="), F.col("id").cast("string"), F.lit(": "), reason))
            return F.when(reason.isNull(), keep).otherwise(fail)
        return F.when(reason.isNull(), keep).otherwise(F.array().cast(f"array<{_ANSWER_STRUCT}>"))

    return _rows(log, pick)


def valid_answers(rows: DataFrame) -> DataFrame:
    """Canonical columns of the rows of `judged` that have no reason."""
    return rows.where(F.col("reason").isNull()).select(*schema.ANSWER_COLUMNS)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Quarantine columns of the rows of `judged` that have a reason."""
    return rows.where(F.col("reason").isNotNull()).select(*schema.REJECT_COLUMNS)


def repaired_answers(rejects: DataFrame) -> DataFrame:
    """The rejected rows that are valid answers once quoted numbers and booleans are read
    as what they quote, with their canonical columns. Rows with any other fault are absent."""
    log = rejects.select(F.col("seq").alias("id"), F.col("event_id").alias("guid"), F.col("actor_id").alias("actorguid"),
                         F.col("level_id").alias("levelguid"), F.col("raw").alias("interaction"))
    raw = F.col("interaction")

    def judge(doc, types):
        reason = payload.reject_reason(raw, doc, types, F.col("levelguid"))
        return F.when(reason.isNull(), F.array(_answer(doc, types))).otherwise(F.array().cast(f"array<{_ANSWER_STRUCT}>"))

    return log.select(F.inline(payload.bind_payload(raw, lambda doc, types: payload.bind_types(payload.unquoted(doc, types), judge))))


ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, "null_payload", "malformed_json", "missing_field", "wrong_type", "missing_level")


def outcome_counts() -> list[Column]:
    """Aggregates over the rows of `judged`: per outcome the number of rows and their least and greatest seq."""
    found = []
    for outcome in OUTCOMES:
        own = F.coalesce(F.col("reason"), F.lit(ACCEPTED)) == outcome
        seq = F.when(own, F.col("seq"))
        found += [F.count_if(own).alias(f"{outcome}_rows"), F.min(seq).alias(f"{outcome}_first"), F.max(seq).alias(f"{outcome}_last")]
    return found


def ledger_rows(counts: dict) -> list[tuple]:
    """(outcome, rows, share, first_seq, last_seq) for every outcome, from the results of `outcome_counts`."""
    total = sum(counts.get(f"{o}_rows") or 0 for o in OUTCOMES)
    rows = {o: counts.get(f"{o}_rows") or 0 for o in OUTCOMES}
    return [(o, rows[o], rows[o] / total if total else None, counts.get(f"{o}_first"), counts.get(f"{o}_last")) for o in OUTCOMES]

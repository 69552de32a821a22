"""Reference SQL for DuckDB that states what the batch queries return.

The SQL runs over the raw tables registered as views under their names
(answer_log, level_exports, learner_accounts). It is written independently of
the Spark operators, with plain windows over whole partitions, and serves as
the expected result in tests. The fragments live in the `sql` folder beside
this module; `reference_sql(name)` assembles the statement for one query.
"""

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

TIMEOUT_MS = 300_000
LONG_TIMEOUT_MS = 21_600_000


@cache
def _fragment(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


@cache
def _tails() -> dict[str, str]:
    out: dict[str, str] = {}
    current = None
    for line in _fragment("tails").splitlines():
        if line.startswith("-- name: "):
            current = line.removeprefix("-- name: ").strip()
            out[current] = ""
        elif current is not None:
            out[current] += line + "\n"
    return out


def _sessions(source: str, timeout: int = TIMEOUT_MS, prefix: str = "") -> str:
    return _fragment("sessions").format(source=source, timeout=timeout, p=prefix)


def _levels(source: str) -> str:
    return _fragment("levels").format(source=source)


def _mastery(source: str) -> str:
    return _fragment("mastery").format(source=source)


_STANDALONE = {
    "ingest_answer_log", "validate_interactions", "parse_interactions", "user_events",
    "actor_history", "log_database_import",
}
_NO_PREFIX = {"account_dedup", "actor_names", "load_level_catalog", "catalog_size"}
_ANSWER_SESSIONS = {"event_gaps", "sessionize", "session_durations", "session_count", "average_session_time", "session_summary"}
_PLAIN_TAILS = {"first_last_activity", "progress_events", "best_level_progress"}
_LEVEL_TAILS = {"level_progress", "level_completion", "catalog_progress", "global_progress", "level_completion_funnel",
                "level_progress_upsert"}
_MASTERY_TAILS = {"rule_mastery", "rule_counts", "rule_level_conflicts", "rule_mastery_rates"}
_REPORT_TAILS = {"daily_report_preview", "daily_report_flat", "daily_report_csv_export", "daily_report_with_names"}


def reference_sql(name: str) -> str:
    """The DuckDB statement whose result the query `name` must equal."""
    base = _fragment("valid_answers")
    t = _tails()
    if name in _NO_PREFIX:
        return _fragment(name)
    if name in _STANDALONE:
        return base + _fragment(name)
    if name in ("daily_active_actors", "cohort_history"):
        return base + _fragment("cohort") + _fragment(name)
    if name == "daily_active_counts":
        return base + _fragment(name)
    if name in _ANSWER_SESSIONS:
        return base + _sessions("answers") + t[name]
    if name == "training_duration":
        return base + _fragment("cohort") + _sessions("history") + t[name]
    if name == "session_summary_by_timeout":
        return base + _sessions("answers") + _sessions("answers", LONG_TIMEOUT_MS, "long_") + t[name]
    if name in _PLAIN_TAILS:
        return base + t[name]
    if name in _LEVEL_TAILS:
        return base + _levels("answers") + t[name]
    if name in _MASTERY_TAILS:
        return base + _levels("answers") + _mastery("answers") + t[name]
    if name == "daily_report_levels":
        return base + _fragment("cohort") + _levels("history") + _mastery("history") + t[name]
    if name in _REPORT_TAILS:
        return (base + _fragment("cohort") + _sessions("history") + _levels("history") + _mastery("history")
                + _fragment("figures") + t[name])
    if name == "daily_report_backfill":
        return base + _sessions("answers") + _levels("answers") + _mastery("answers") + _fragment("figures") + t[name]
    raise KeyError(f"no reference SQL for {name!r}")


REFERENCE_QUERIES = sorted(
    _STANDALONE | _NO_PREFIX | _ANSWER_SESSIONS | _PLAIN_TAILS | _LEVEL_TAILS | _MASTERY_TAILS | _REPORT_TAILS
    | {"daily_active_actors", "cohort_history", "daily_active_counts", "training_duration",
       "session_summary_by_timeout", "daily_report_levels", "daily_report_backfill"}
)

"""DuckDB statements of what the stage-delay jobs return."""

from stagewise.functions.sql_text import MICROS_PER_HOUR, micros, week

_TRANSITIONS = (
    ("created_to_sent", "created_timestamp", "sent_timestamp"),
    ("sent_to_viewed", "sent_timestamp", "viewed_timestamp"),
    ("viewed_to_signed", "viewed_timestamp", "signed_timestamp"),
    ("signed_to_accepted", "signed_timestamp", "accepted_timestamp"),
)


def _stats(name: str, a: str, b: str) -> str:
    return f"""
SELECT '{name}' AS transition, count(us)::BIGINT AS pairs,
       sum(us)::DOUBLE / count(us)::DOUBLE / {MICROS_PER_HOUR} AS mean_hours,
       min(us)::DOUBLE / {MICROS_PER_HOUR} AS min_hours,
       max(us)::DOUBLE / {MICROS_PER_HOUR} AS max_hours
FROM (SELECT {micros(a, b)} AS us FROM offers)"""


STAGE_DELAY_STATS_SQL = "\nUNION ALL".join(_stats(*t) for t in _TRANSITIONS)


def _weekly(name: str, a: str, b: str) -> str:
    return f"""
SELECT cohort_week, '{name}' AS transition, count(us)::BIGINT AS pairs,
       sum(us)::DOUBLE / count(us)::DOUBLE / {MICROS_PER_HOUR} AS mean_hours
FROM (SELECT {week('created_timestamp')} AS cohort_week, {micros(a, b)} AS us
      FROM offers WHERE created_timestamp IS NOT NULL)
WHERE us IS NOT NULL GROUP BY cohort_week"""


STAGE_DELAY_BY_COHORT_WEEK_SQL = "\nUNION ALL".join(_weekly(*t) for t in _TRANSITIONS)

_STAGES = (
    ("created", "created_timestamp"),
    ("sent", "sent_timestamp"),
    ("viewed", "viewed_timestamp"),
    ("signed", "signed_timestamp"),
    ("accepted", "accepted_timestamp"),
)


def _backwards(a, b) -> str:
    return f"""
SELECT offer_id, '{a[0]}' AS earlier_stage, '{b[0]}' AS later_stage,
       {a[1]} AS earlier_time, {b[1]} AS later_time
FROM offers WHERE {b[1]} < {a[1]}"""


STAGE_TIME_ORDER_VIOLATIONS_SQL = "\nUNION ALL".join(
    _backwards(a, b) for i, a in enumerate(_STAGES) for b in _STAGES[i + 1 :]
)

"""DuckDB statements of what repairing and cleaning the tables return."""

from stagewise.operators.repair import STANDARD_VALUES

_STAGES = ("created", "sent", "viewed", "signed", "accepted")
_LOGGED = ",\n         ".join(
    f"min(timestamp) FILTER (lower(event_name) = 'offer {s}' AND timestamp <= ingested_at) AS {s}"
    for s in _STAGES
)
_FILLED = ",\n       ".join(
    f"coalesce(o.{s}_timestamp, e.{s}) AS {s}_timestamp" for s in _STAGES
)

REPAIR_OFFERS_SQL = f"""
WITH e AS (
  SELECT offer_id, {_LOGGED},
         CASE WHEN count(DISTINCT candidate_id) = 1 THEN min(candidate_id) END AS candidate_id
  FROM offer_events GROUP BY offer_id
)
SELECT o.offer_id, coalesce(o.candidate_id, e.candidate_id) AS candidate_id,
       o.offer_status, o.offer_hash,
       {_FILLED}
FROM offers o LEFT JOIN e ON o.offer_id = e.offer_id
"""

_KEPT = {
    "candidates": "candidates",
    "interviews": "interviews",
    "offers": "(SELECT DISTINCT ON (offer_id) * FROM offers)",
    "offer_events": "(SELECT DISTINCT ON (event_id) * FROM offer_events ORDER BY event_id, ingested_at)",
}


def _cleaned(table: str) -> str:
    column, values = STANDARD_VALUES[table]
    plain = f"lower(regexp_replace({column}, '[\\s\\pZ-]+', '', 'g'))"
    cases = "".join(
        f" WHEN '{v.replace(' ', '').replace('-', '').lower()}' THEN '{v}'" for v in values
    )
    if "Cancelled" in values:
        cases += " WHEN 'canceled' THEN 'Cancelled'"
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS rows_read,
       count(*)::BIGINT AS rows_written,
       (count(*) FILTER (standard <> {column}))::BIGINT AS values_corrected,
       (count(*) FILTER (standard IS NULL))::BIGINT AS values_unknown
FROM (SELECT {column}, CASE {plain}{cases} END AS standard FROM {_KEPT[table]})"""


CLEAN_OFFER_STORE_SQL = "\nUNION ALL".join(_cleaned(t) for t in STANDARD_VALUES)

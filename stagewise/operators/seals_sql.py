"""DuckDB statements of what the seal jobs return."""

from stagewise.functions.sql_text import seal

VERIFY_OFFERS_SQL = f"""
SELECT offer_id,
       CASE WHEN offer_hash IS NULL THEN 'UNSIGNED'
            WHEN offer_hash = recomputed THEN 'VERIFIED' ELSE 'TAMPERED' END AS status,
       offer_hash AS stored_hash,
       CASE WHEN offer_hash IS NOT NULL THEN recomputed END AS recomputed_hash,
       CASE WHEN offer_hash IS NULL THEN 'Offer was never signed.' END AS reason
FROM (SELECT *, {seal()} AS recomputed FROM offers)
"""

VERIFY_OFFER_IDS_SQL = f"""
WITH requests AS (SELECT DISTINCT offer_id FROM offer_events WHERE offer_id IS NOT NULL),
     verdicts AS ({VERIFY_OFFERS_SQL})
SELECT r.offer_id, coalesce(v.status, 'NOT_FOUND') AS status, v.stored_hash,
       v.recomputed_hash, v.reason
FROM requests r LEFT JOIN verdicts v ON r.offer_id = v.offer_id
"""

SAMPLE_SEALED_OFFER_SQL = """
SELECT offer_id FROM (SELECT min(offer_id) AS offer_id FROM offers WHERE offer_hash IS NOT NULL)
WHERE offer_id IS NOT NULL
"""

VERIFICATION_COUNTS_SQL = f"""
SELECT status, count(*)::BIGINT AS offers FROM ({VERIFY_OFFERS_SQL}) GROUP BY status
"""

TAMPERED_OFFER_CONTACTS_SQL = f"""
SELECT o.offer_id, o.candidate_id, c.full_name, c.email,
       o.offer_hash AS stored_hash, o.recomputed AS recomputed_hash
FROM (SELECT *, {seal()} AS recomputed FROM offers) o
LEFT JOIN candidates c ON o.candidate_id = c.candidate_id
WHERE o.offer_hash IS NOT NULL AND o.offer_hash <> o.recomputed
"""

SEAL_OFFERS_SQL = f"""
SELECT offer_id, candidate_id, offer_status,
       CASE WHEN offer_hash IS NULL AND signed_timestamp IS NOT NULL THEN {seal()}
            ELSE offer_hash END AS offer_hash,
       created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
FROM offers
"""

_SECONDS = "date_trunc('second', {0})"


def _sealed(candidate: str, created: str) -> str:
    return (
        f"sha256(coalesce({candidate}, 'None') || '|' || t.offer_id || '|' || "
        f"coalesce(strftime({created}, '%Y-%m-%dT%H:%M:%S'), 'None') || '|TAG_V1')"
    )


EXPLAIN_TAMPERED_OFFERS_SQL = f"""
WITH t AS (
  SELECT row_number() OVER () AS row, * FROM offers
  WHERE offer_hash IS NOT NULL AND offer_hash <> {seal()}
), who AS (
  SELECT DISTINCT offer_id, candidate_id AS v FROM offer_events WHERE candidate_id IS NOT NULL
), born AS (
  SELECT DISTINCT offer_id, {_SECONDS.format("timestamp")} AS v FROM offer_events
  WHERE timestamp IS NOT NULL AND lower(event_name) = 'offer created'
), tries AS (
  SELECT row, 0 AS edited, candidate_id AS c, {_SECONDS.format("created_timestamp")} AS b
  FROM t WHERE lower(offer_hash) = {_sealed("candidate_id", "created_timestamp")}
  UNION ALL
  SELECT row, 1, who.v, {_SECONDS.format("created_timestamp")} FROM t JOIN who USING (offer_id)
  WHERE lower(offer_hash) = {_sealed("who.v", "created_timestamp")}
  UNION ALL
  SELECT row, 1, candidate_id, born.v FROM t JOIN born USING (offer_id)
  WHERE lower(offer_hash) = {_sealed("candidate_id", "born.v")}
  UNION ALL
  SELECT row, 1, who.v, born.v FROM t JOIN who USING (offer_id) JOIN born USING (offer_id)
  WHERE lower(offer_hash) = {_sealed("who.v", "born.v")}
), fits AS (
  SELECT row, min(edited) AS edited, any_value(c) AS c, any_value(b) AS b FROM tries GROUP BY row
)
SELECT offer_id,
       CASE WHEN edited = 0 THEN 'retyped' WHEN edited = 1 THEN 'edited'
            WHEN EXISTS (SELECT 1 FROM offers o WHERE lower(o.offer_hash) = lower(t.offer_hash)
                         AND o.offer_id <> t.offer_id) THEN 'copied'
            ELSE 'unknown' END AS cause,
       c AS sealed_candidate_id, b AS sealed_created_timestamp
FROM t LEFT JOIN fits USING (row)
"""

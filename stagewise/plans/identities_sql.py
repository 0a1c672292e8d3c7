"""DuckDB statements of the records that merging people removes, and of offers under new ids."""

from stagewise.functions.sql_text import seal

MERGE_DUPLICATE_CANDIDATES_SQL = r"""
WITH c AS (
  SELECT candidate_id,
         first_value(candidate_id) OVER (
           PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))
           ORDER BY created_at NULLS LAST, candidate_id) AS kept_candidate_id
  FROM candidates WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
)
SELECT candidate_id, kept_candidate_id,
       (SELECT count(*) FROM offers o WHERE o.candidate_id = c.candidate_id)::BIGINT AS offers_moved,
       (SELECT count(*) FROM interviews i WHERE i.candidate_id = c.candidate_id)::BIGINT AS interviews_moved,
       (SELECT count(*) FROM offer_events e WHERE e.candidate_id = c.candidate_id)::BIGINT AS events_moved
FROM c WHERE candidate_id <> kept_candidate_id
"""


def pseudonymised_offers(secret: str) -> str:
    """The offers table under the new ids and seals that belong to ``secret``."""

    def keyed(kind: str, value: str) -> str:
        return f"sha256('{secret}|' || sha256('{secret}|{kind}|' || {value}))"

    return f"""
WITH o AS (
  SELECT offer_hash AS old_hash, {seal()} AS right_hash, * REPLACE (
    {keyed("id", "offer_id")} AS offer_id, {keyed("id", "candidate_id")} AS candidate_id)
  FROM offers
),
seals AS (SELECT DISTINCT old_hash, {seal()} AS new_hash
          FROM o WHERE old_hash = right_hash)
SELECT offer_id, candidate_id, offer_status,
       coalesce(new_hash, {keyed("seal", "o.old_hash")}) AS offer_hash,
       created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
FROM o LEFT JOIN seals ON o.old_hash = seals.old_hash
"""

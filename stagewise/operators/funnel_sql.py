"""DuckDB statements of what the funnel jobs return, over a view named ``offers``."""

from stagewise.functions.sql_text import cents, pct, rate

_COUNTS = """
SELECT count(*)::BIGINT AS total_offers,
       count(sent_timestamp)::BIGINT AS sent,
       count(viewed_timestamp)::BIGINT AS viewed,
       count(signed_timestamp)::BIGINT AS signed,
       count(accepted_timestamp)::BIGINT AS accepted
FROM offers
"""

OFFER_COUNT_SQL = """
SELECT count(*)::BIGINT AS total_offers, count(*) > 0 AS has_data FROM offers
"""

FUNNEL_COUNTS_SQL = _COUNTS

FUNNEL_RATES_SQL = f"""
WITH c AS ({_COUNTS})
SELECT {rate('sent', 'total_offers')} AS send_rate_pct,
       {rate('viewed', 'sent')} AS view_rate_pct,
       {rate('signed', 'viewed')} AS sign_rate_pct,
       {rate('accepted', 'signed')} AS acceptance_rate_pct,
       {rate('accepted', 'total_offers')} AS overall_offer_to_acceptance_pct
FROM c
"""

ACCEPTANCE_RATIO_SQL = """
SELECT count(accepted_timestamp)::DOUBLE / NULLIF(count(signed_timestamp)::DOUBLE, 0)
       AS acceptance_rate
FROM offers
"""

FUNNEL_STAGES_SQL = f"""
WITH c AS ({_COUNTS}),
s AS (
  SELECT 1 AS stage_order, 'Offer Created' AS stage, total_offers AS count, total_offers AS base FROM c
  UNION ALL SELECT 2, 'Offer Sent', sent, total_offers FROM c
  UNION ALL SELECT 3, 'Offer Viewed', viewed, total_offers FROM c
  UNION ALL SELECT 4, 'Offer Signed', signed, total_offers FROM c
  UNION ALL SELECT 5, 'Offer Accepted', accepted, total_offers FROM c
)
SELECT stage_order, stage, count, {cents(pct('count', 'base'))} AS pct_of_initial FROM s
"""

FUNNEL_DROPOFF_SQL = f"""
WITH c AS ({_COUNTS}),
s AS (
  SELECT 1 AS stage_order, 'Created' AS stage, total_offers AS count, NULL::BIGINT AS prev FROM c
  UNION ALL SELECT 2, 'Sent', sent, total_offers FROM c
  UNION ALL SELECT 3, 'Viewed', viewed, sent FROM c
  UNION ALL SELECT 4, 'Signed', signed, viewed FROM c
  UNION ALL SELECT 5, 'Accepted', accepted, signed FROM c
)
SELECT stage_order, stage, count, (prev - count)::BIGINT AS dropoff_from_prev,
       {cents(pct('prev - count', 'prev'))} AS dropoff_pct
FROM s
"""

CANDIDATE_FUNNEL_COUNTS_SQL = """
SELECT count(DISTINCT candidate_id)::BIGINT AS candidates_offered,
       count(DISTINCT CASE WHEN sent_timestamp IS NOT NULL THEN candidate_id END)::BIGINT
         AS candidates_sent,
       count(DISTINCT CASE WHEN viewed_timestamp IS NOT NULL THEN candidate_id END)::BIGINT
         AS candidates_viewed,
       count(DISTINCT CASE WHEN signed_timestamp IS NOT NULL THEN candidate_id END)::BIGINT
         AS candidates_signed,
       count(DISTINCT CASE WHEN accepted_timestamp IS NOT NULL THEN candidate_id END)::BIGINT
         AS candidates_accepted
FROM offers
"""

CANDIDATE_FURTHEST_STAGE_SQL = """
WITH per AS (
  SELECT candidate_id, count(*) AS offers,
         max(CASE WHEN accepted_timestamp IS NOT NULL THEN 5
                  WHEN signed_timestamp IS NOT NULL THEN 4
                  WHEN viewed_timestamp IS NOT NULL THEN 3
                  WHEN sent_timestamp IS NOT NULL THEN 2
                  ELSE 1 END) AS stage_rank
  FROM offers WHERE candidate_id IS NOT NULL GROUP BY candidate_id
)
SELECT c.candidate_id, c.full_name, coalesce(p.offers, 0)::BIGINT AS offers,
       CASE p.stage_rank WHEN 1 THEN 'Created' WHEN 2 THEN 'Sent' WHEN 3 THEN 'Viewed'
                         WHEN 4 THEN 'Signed' WHEN 5 THEN 'Accepted' END AS furthest_stage
FROM candidates c LEFT JOIN per p ON c.candidate_id = p.candidate_id
"""

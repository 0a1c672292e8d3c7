"""DuckDB statements of what the daily and weekly cohort jobs return."""

from stagewise.functions.sql_text import cents_scaled, pct, rate, week

_STAGES = """count(sent_timestamp)::BIGINT AS sent,
       count(viewed_timestamp)::BIGINT AS viewed,
       count(signed_timestamp)::BIGINT AS signed,
       count(accepted_timestamp)::BIGINT AS accepted"""

DAILY_CONVERSION_SQL = f"""
SELECT CAST(created_timestamp AS DATE) AS day,
       count(*)::BIGINT AS offers_created,
       count(accepted_timestamp)::BIGINT AS offers_accepted,
       {cents_scaled(pct('count(accepted_timestamp)', 'count(*)'))} AS acceptance_rate_pct
FROM offers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEEKLY_COHORT_ACCEPTANCE_SQL = f"""
SELECT {week('created_timestamp')} AS cohort_week,
       count(*)::BIGINT AS total_offers,
       count(accepted_timestamp)::BIGINT AS accepted,
       {cents_scaled(pct('count(accepted_timestamp)', 'count(*)'))} AS acceptance_rate_pct
FROM offers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DAILY_FUNNEL_COUNTS_SQL = f"""
SELECT CAST(created_timestamp AS DATE) AS day, count(*)::BIGINT AS offers,
       {_STAGES}
FROM offers GROUP BY 1
"""

WEEKLY_COHORT_FUNNEL_SQL = f"""
WITH w AS (
  SELECT {week('created_timestamp')} AS cohort_week, count(*)::BIGINT AS total_offers,
         {_STAGES}
  FROM offers GROUP BY 1
)
SELECT cohort_week, total_offers, sent, viewed, signed, accepted,
       {rate('sent', 'total_offers')} AS send_rate_pct,
       {rate('viewed', 'sent')} AS view_rate_pct,
       {rate('signed', 'viewed')} AS sign_rate_pct,
       {rate('accepted', 'signed')} AS acceptance_rate_pct,
       {rate('accepted', 'total_offers')} AS overall_offer_to_acceptance_pct
FROM w
"""

_FLOW_STAGES = ("created", "sent", "viewed", "signed", "accepted")
_REACHED = " UNION ALL ".join(
    f"SELECT '{s}' AS stage, CAST({s}_timestamp AS DATE) AS day FROM offers "
    f"WHERE {s}_timestamp IS NOT NULL"
    for s in _FLOW_STAGES
)
_RUNNING = ", ".join(
    f"sum(count(*) FILTER (stage = '{s}')) OVER (ORDER BY day)::BIGINT AS {s}" for s in _FLOW_STAGES
)

OFFER_CUMULATIVE_FLOW_SQL = f"SELECT day, {_RUNNING} FROM ({_REACHED}) GROUP BY day"

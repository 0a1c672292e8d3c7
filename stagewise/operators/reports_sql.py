"""DuckDB statements of what the headline reports return."""

from stagewise.functions.sql_text import rate
from stagewise.operators.quality_sql import REPORT_AS_OF, VALIDATION_SUMMARY_SQL, FRESHNESS_SQL
from stagewise.operators.reports import METRICS


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_VALUES = f"""
SELECT count(*)::BIGINT AS total_offers,
       count(sent_timestamp)::BIGINT AS sent,
       count(viewed_timestamp)::BIGINT AS viewed,
       count(signed_timestamp)::BIGINT AS signed,
       count(accepted_timestamp)::BIGINT AS accepted,
       (SELECT count(*) FROM interviews)::BIGINT AS interviews_total,
       (SELECT count_if(interview_status = 'Completed') FROM interviews)::BIGINT
         AS interviews_completed
FROM offers
"""

_VALUE_SQL = {
    "total_offers": "total_offers::DOUBLE",
    "send_rate_pct": rate("sent", "total_offers"),
    "view_rate_pct": rate("viewed", "sent"),
    "sign_rate_pct": rate("signed", "viewed"),
    "acceptance_rate_pct": rate("accepted", "signed"),
    "overall_offer_to_acceptance_pct": rate("accepted", "total_offers"),
    "interviews_total": "interviews_total::DOUBLE",
    "completion_rate_pct": rate("interviews_completed", "interviews_total"),
}

METRIC_DICTIONARY_SQL = f"WITH v AS ({_VALUES})\n" + "\nUNION ALL\n".join(
    f"SELECT {_quoted(name)} AS metric, {_quoted(source)} AS source, "
    f"{_quoted(decision)} AS decision, {_VALUE_SQL[column]} AS value FROM v"
    for name, source, decision, column in METRICS
)

DASHBOARD_SUMMARY_SQL = f"""
WITH c AS ({_VALUES}),
     k AS (SELECT count_if(interview_status = 'Scheduled')::BIGINT AS interviews_scheduled,
                  count_if(interview_status = 'Completed')::BIGINT AS interviews_completed,
                  count_if(interview_status = 'Cancelled')::BIGINT AS interviews_cancelled,
                  count_if(interview_status = 'No-Show')::BIGINT AS interviews_no_show
           FROM interviews),
     v AS ({VALIDATION_SUMMARY_SQL}),
     f AS ({FRESHNESS_SQL})
SELECT c.total_offers, c.sent, c.viewed, c.signed, c.accepted,
       {rate('c.sent', 'c.total_offers')} AS send_rate_pct,
       {rate('c.viewed', 'c.sent')} AS view_rate_pct,
       {rate('c.signed', 'c.viewed')} AS sign_rate_pct,
       {rate('c.accepted', 'c.signed')} AS acceptance_rate_pct,
       {rate('c.accepted', 'c.total_offers')} AS overall_offer_to_acceptance_pct,
       k.interviews_scheduled, k.interviews_completed, k.interviews_cancelled,
       k.interviews_no_show,
       v.overall_status AS data_quality_status,
       f.status AS freshness_status,
       TIMESTAMP '{REPORT_AS_OF}' AS generated_at
FROM c, k, v, f
"""

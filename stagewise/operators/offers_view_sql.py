"""DuckDB statements of what the offer listings return."""

_JOINED = """
SELECT c.candidate_id, c.full_name, c.email, o.offer_status,
       o.created_timestamp, o.sent_timestamp, o.viewed_timestamp,
       o.signed_timestamp, o.accepted_timestamp
FROM offers o JOIN candidates c ON o.candidate_id = c.candidate_id"""

_NEWEST_FIRST = "ORDER BY o.created_timestamp DESC NULLS LAST, o.offer_id ASC"

CANDIDATE_OFFERS_SQL = """
SELECT o.candidate_id, c.full_name, o.offer_status, o.signed_timestamp, o.accepted_timestamp
FROM offers o JOIN candidates c ON o.candidate_id = c.candidate_id
"""

RECENT_CANDIDATE_FUNNEL_SQL = f"{_JOINED}\n{_NEWEST_FIRST}\nLIMIT 200"

ACCEPTANCE_REPORT_SQL = f"{_JOINED}\n{_NEWEST_FIRST}\nLIMIT 100000"

FULL_ACCEPTANCE_REPORT_SQL = _JOINED

"""DuckDB statements of what the interview jobs return."""

from stagewise.functions.sql_text import cents, hours, pct, rate, ts, week

REPORT_AS_OF = "2026-07-10 00:00:00"

INTERVIEW_STATUS_COUNTS_SQL = f"""
SELECT interview_status, count(*)::BIGINT AS count,
       {cents(pct('count(*)', '(SELECT count(*) FROM interviews)'))} AS share_pct
FROM interviews GROUP BY interview_status
"""

INTERVIEW_KPIS_SQL = f"""
WITH k AS (
  SELECT count_if(interview_status = 'Scheduled')::BIGINT AS interviews_scheduled,
         count_if(interview_status = 'Completed')::BIGINT AS interviews_completed,
         count_if(interview_status = 'Cancelled')::BIGINT AS interviews_cancelled,
         count_if(interview_status = 'No-Show')::BIGINT AS interviews_no_show,
         count(*)::BIGINT AS interviews_total
  FROM interviews
)
SELECT *, {rate('interviews_completed', 'interviews_total')} AS completion_rate_pct FROM k
"""

PENDING_OFFERS = """
SELECT o.candidate_id, o.offer_id, o.accepted_timestamp FROM offers o
WHERE o.accepted_timestamp IS NOT NULL AND o.candidate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM interviews i WHERE i.candidate_id = o.candidate_id)
"""

UNSCHEDULED_ACCEPTED_SQL = PENDING_OFFERS

UPCOMING_INTERVIEWS_SQL = """
SELECT i.interview_id, c.full_name, c.email, i.schedule_time, i.interview_status
FROM interviews i JOIN candidates c ON i.candidate_id = c.candidate_id
WHERE i.interview_status = 'Scheduled'
ORDER BY i.schedule_time ASC NULLS FIRST, i.interview_id ASC
LIMIT 100
"""

OVERDUE_SCHEDULED_INTERVIEWS_SQL = f"""
SELECT interview_id, candidate_id, schedule_time,
       {cents(hours('schedule_time', ts(REPORT_AS_OF)))} AS hours_overdue
FROM interviews
WHERE interview_status = 'Scheduled' AND schedule_time IS NOT NULL
  AND schedule_time < {ts(REPORT_AS_OF)}
"""

ORPHAN_INTERVIEWS_SQL = """
SELECT i.interview_id, i.candidate_id, i.schedule_time, i.interview_status FROM interviews i
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = i.candidate_id)
"""

WEEKLY_INTERVIEW_STATUS_SQL = f"""
SELECT {week('schedule_time')} AS week, interview_status, count(*)::BIGINT AS interviews
FROM interviews GROUP BY 1, 2
"""

ACCEPTANCE_TO_INTERVIEW_HOURS_SQL = f"""
WITH first_slot AS (
  SELECT candidate_id, min(schedule_time) AS first_slot FROM interviews
  WHERE candidate_id IS NOT NULL AND schedule_time IS NOT NULL GROUP BY candidate_id
)
SELECT o.offer_id, o.candidate_id, o.accepted_timestamp, f.first_slot,
       {hours('o.accepted_timestamp', 'f.first_slot')} AS hours_to_first_slot
FROM offers o LEFT JOIN first_slot f ON o.candidate_id = f.candidate_id
WHERE o.accepted_timestamp IS NOT NULL AND o.candidate_id IS NOT NULL
"""

INTERVIEW_OUTCOME_BY_ACCEPTANCE_WEEK_SQL = f"""
WITH c AS (
  SELECT candidate_id, {week('min(created_timestamp)')} AS cohort_week
  FROM offers
  WHERE accepted_timestamp IS NOT NULL AND created_timestamp IS NOT NULL
    AND candidate_id IS NOT NULL
  GROUP BY candidate_id
), k AS (
  SELECT c.cohort_week, count(*)::BIGINT AS interviews,
         count_if(i.interview_status = 'Scheduled')::BIGINT AS interviews_scheduled,
         count_if(i.interview_status = 'Completed')::BIGINT AS interviews_completed,
         count_if(i.interview_status = 'Cancelled')::BIGINT AS interviews_cancelled,
         count_if(i.interview_status = 'No-Show')::BIGINT AS interviews_no_show
  FROM interviews i JOIN c ON i.candidate_id = c.candidate_id
  GROUP BY c.cohort_week
)
SELECT *, {rate('interviews_completed', 'interviews')} AS completion_rate_pct,
       {rate('interviews_no_show', 'interviews')} AS no_show_rate_pct
FROM k
"""

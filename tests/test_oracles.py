"""Every job whose result SQL can state, against DuckDB over the same Parquet files.

The approximate jobs have no entry: their answers are checked against
bounds in their own tests.
"""

import pytest

from stagewise.operators import (
    cohorts_sql,
    delays_sql,
    events_sql,
    funnel_sql,
    interviews_sql,
    lifecycle_sql,
    offers_view_sql,
    quality_sql,
    repair_sql,
    reports_sql,
    seals_sql,
    timeline_sql,
)
from stagewise.plans import identities_sql, runs, runs_sql
from tests.conftest import bag, duck

CASES = {
    "offer_count": (runs.offer_count, funnel_sql.OFFER_COUNT_SQL),
    "funnel_counts": (runs.funnel_counts, funnel_sql.FUNNEL_COUNTS_SQL),
    "funnel_rates": (runs.funnel_rates, funnel_sql.FUNNEL_RATES_SQL),
    "acceptance_ratio": (runs.acceptance_ratio, funnel_sql.ACCEPTANCE_RATIO_SQL),
    "funnel_stages": (runs.funnel_stages, funnel_sql.FUNNEL_STAGES_SQL),
    "funnel_dropoff": (runs.funnel_dropoff, funnel_sql.FUNNEL_DROPOFF_SQL),
    "candidate_funnel_counts": (runs.candidate_funnel_counts, funnel_sql.CANDIDATE_FUNNEL_COUNTS_SQL),
    "candidate_furthest_stage": (runs.candidate_furthest_stage, funnel_sql.CANDIDATE_FURTHEST_STAGE_SQL),
    "daily_conversion": (runs.daily_conversion, cohorts_sql.DAILY_CONVERSION_SQL),
    "weekly_cohort_acceptance": (runs.weekly_cohort_acceptance, cohorts_sql.WEEKLY_COHORT_ACCEPTANCE_SQL),
    "daily_funnel_counts": (runs.daily_funnel_counts, cohorts_sql.DAILY_FUNNEL_COUNTS_SQL),
    "weekly_cohort_funnel": (runs.weekly_cohort_funnel, cohorts_sql.WEEKLY_COHORT_FUNNEL_SQL),
    "stage_delay_stats": (runs.stage_delay_stats, delays_sql.STAGE_DELAY_STATS_SQL),
    "stage_delay_by_cohort_week": (runs.stage_delay_by_cohort_week, delays_sql.STAGE_DELAY_BY_COHORT_WEEK_SQL),
    "stage_time_order_violations": (runs.stage_time_order_violations, delays_sql.STAGE_TIME_ORDER_VIOLATIONS_SQL),
    "candidate_offers": (runs.candidate_offers, offers_view_sql.CANDIDATE_OFFERS_SQL),
    "recent_candidate_funnel": (runs.recent_candidate_funnel, offers_view_sql.RECENT_CANDIDATE_FUNNEL_SQL),
    "metric_dictionary": (runs.metric_dictionary, reports_sql.METRIC_DICTIONARY_SQL),
    "interview_status_counts": (runs.interview_status_counts, interviews_sql.INTERVIEW_STATUS_COUNTS_SQL),
    "interview_kpis": (runs.interview_kpis, interviews_sql.INTERVIEW_KPIS_SQL),
    "unscheduled_accepted": (runs.unscheduled_accepted, interviews_sql.UNSCHEDULED_ACCEPTED_SQL),
    "upcoming_interviews": (runs.upcoming_interviews, interviews_sql.UPCOMING_INTERVIEWS_SQL),
    "acceptance_to_interview_hours": (
        runs.acceptance_to_interview_hours,
        interviews_sql.ACCEPTANCE_TO_INTERVIEW_HOURS_SQL,
    ),
    "candidate_offer_timeline": (runs.candidate_offer_timeline, timeline_sql.CANDIDATE_OFFER_TIMELINE_SQL),
    "offer_reissue_gaps": (runs.offer_reissue_gaps, timeline_sql.OFFER_REISSUE_GAPS_SQL),
    "offer_event_gaps": (runs.offer_event_gaps, events_sql.OFFER_EVENT_GAPS_SQL),
    "overwrite_tables": (runs.overwrite_tables, runs_sql.LOAD_OFFER_STORE_SQL),
    "candidate_time_to_first_offer": (
        runs.candidate_time_to_first_offer,
        timeline_sql.CANDIDATE_TIME_TO_FIRST_OFFER_SQL,
    ),
    "weekly_time_to_first_offer": (
        runs.weekly_time_to_first_offer,
        timeline_sql.WEEKLY_TIME_TO_FIRST_OFFER_SQL,
    ),
    "offer_cumulative_flow": (runs.offer_cumulative_flow, cohorts_sql.OFFER_CUMULATIVE_FLOW_SQL),
    "common_offer_paths": (runs.common_offer_paths, events_sql.COMMON_OFFER_PATHS_SQL),
    "stream_offer_table": (runs.stream_offer_table, events_sql.STREAM_OFFER_TABLE_SQL),
    "merge_duplicate_candidates": (
        runs.merge_duplicate_candidates,
        identities_sql.MERGE_DUPLICATE_CANDIDATES_SQL,
    ),
    "pseudonymise_offer_store": (
        lambda spark, folder: runs.pseudonymise_offer_store(spark, folder, "made-up secret"),
        identities_sql.pseudonymised_offers("made-up secret"),
    ),
    "stalled_offers": (runs.stalled_offers, events_sql.STALLED_OFFERS_SQL),
    "explain_tampered_offers": (runs.explain_tampered_offers, seals_sql.EXPLAIN_TAMPERED_OFFERS_SQL),
    "repair_offers": (runs.repair_offers, repair_sql.REPAIR_OFFERS_SQL),
    "clean_offer_store": (runs.clean_offer_store, repair_sql.CLEAN_OFFER_STORE_SQL),
    "nightly_offer_run": (runs.nightly_offer_run, runs_sql.NIGHTLY_OFFER_RUN_SQL),
    "dashboard_summary": (runs.dashboard_summary, reports_sql.DASHBOARD_SUMMARY_SQL),
    "interview_outcome_by_acceptance_week": (
        runs.interview_outcome_by_acceptance_week,
        interviews_sql.INTERVIEW_OUTCOME_BY_ACCEPTANCE_WEEK_SQL,
    ),
    "overdue_scheduled_interviews": (runs.overdue_scheduled_interviews, interviews_sql.OVERDUE_SCHEDULED_INTERVIEWS_SQL),
    "orphan_interviews": (runs.orphan_interviews, interviews_sql.ORPHAN_INTERVIEWS_SQL),
    "weekly_interview_status": (runs.weekly_interview_status, interviews_sql.WEEKLY_INTERVIEW_STATUS_SQL),
    "duplicate_offers": (runs.duplicate_offers, quality_sql.DUPLICATE_OFFERS_SQL),
    "missing_hash_offers": (runs.missing_hash_offers, quality_sql.MISSING_HASH_OFFERS_SQL),
    "freshness": (runs.freshness, quality_sql.FRESHNESS_SQL),
    "last_event_per_offer": (runs.last_event_per_offer, quality_sql.LAST_EVENT_PER_OFFER_SQL),
    "orphan_events": (runs.orphan_events, quality_sql.ORPHAN_EVENTS_SQL),
    "stage_order_violations": (runs.stage_order_violations, quality_sql.STAGE_ORDER_VIOLATIONS_SQL),
    "event_integrity": (runs.event_integrity, quality_sql.EVENT_INTEGRITY_SQL),
    "constraint_audit": (runs.constraint_audit, quality_sql.CONSTRAINT_AUDIT_SQL),
    "validation_summary": (runs.validation_summary, quality_sql.VALIDATION_SUMMARY_SQL),
    "quarantine_offers": (runs.quarantine_offers, quality_sql.QUARANTINE_OFFERS_SQL),
    "duplicate_event_ids": (runs.duplicate_event_ids, quality_sql.DUPLICATE_EVENT_IDS_SQL),
    "late_arriving_events": (runs.late_arriving_events, quality_sql.LATE_ARRIVING_EVENTS_SQL),
    "future_dated_events": (runs.future_dated_events, quality_sql.FUTURE_DATED_EVENTS_SQL),
    "duplicate_candidate_emails": (runs.duplicate_candidate_emails, quality_sql.DUPLICATE_CANDIDATE_EMAILS_SQL),
    "copied_offers": (runs.copied_offers, quality_sql.COPIED_OFFERS_SQL),
    "status_mismatches": (runs.status_mismatches, lifecycle_sql.STATUS_MISMATCHES_SQL),
    "derive_offer_status": (runs.derive_offer_status, lifecycle_sql.DERIVE_OFFER_STATUS_SQL),
    "offer_event_log": (runs.offer_event_log, lifecycle_sql.OFFER_EVENT_LOG_SQL),
    "event_funnel_counts": (runs.event_funnel_counts, events_sql.EVENT_FUNNEL_COUNTS_SQL),
    "daily_event_volume": (runs.daily_event_volume, events_sql.DAILY_EVENT_VOLUME_SQL),
    "top_event_offers": (runs.top_event_offers, events_sql.TOP_EVENT_OFFERS_SQL),
    "event_offer_mismatches": (runs.event_offer_mismatches, events_sql.EVENT_OFFER_MISMATCHES_SQL),
    "verify_offers": (runs.verify_offers, seals_sql.VERIFY_OFFERS_SQL),
    "verify_offer_ids": (runs.verify_offer_ids, seals_sql.VERIFY_OFFER_IDS_SQL),
    "sample_sealed_offer": (runs.sample_sealed_offer, seals_sql.SAMPLE_SEALED_OFFER_SQL),
    "verification_counts": (runs.verification_counts, seals_sql.VERIFICATION_COUNTS_SQL),
    "tampered_offer_contacts": (runs.tampered_offer_contacts, seals_sql.TAMPERED_OFFER_CONTACTS_SQL),
    "seal_offers": (runs.seal_offers, seals_sql.SEAL_OFFERS_SQL),
    "load_offer_store": (runs.load_offer_store, runs_sql.LOAD_OFFER_STORE_SQL),
    "scan_table": (runs.scan_table, runs_sql.SCAN_OFFERS_SQL),
    "export_tables_csv": (runs.export_tables_csv, runs_sql.EXPORT_TABLES_CSV_SQL),
    "csv_round_trip": (runs.csv_round_trip, runs_sql.CSV_ROUND_TRIP_SQL),
    "export_acceptance_report": (runs.export_acceptance_report, offers_view_sql.ACCEPTANCE_REPORT_SQL),
    "export_full_acceptance_report": (runs.export_full_acceptance_report, offers_view_sql.FULL_ACCEPTANCE_REPORT_SQL),
    "export_dashboard_summary": (runs.export_dashboard_summary, reports_sql.DASHBOARD_SUMMARY_SQL),
    "auto_schedule_interviews": (runs.auto_schedule_interviews, runs_sql.AUTO_SCHEDULE_INTERVIEWS_SQL),
    "scheduler_run": (runs.scheduler_run, runs_sql.SCHEDULER_RUN_SQL),
    "stream_event_ingest": (runs.stream_event_ingest, runs_sql.STREAM_EVENT_INGEST_SQL),
    "stream_freshness": (runs.stream_freshness, quality_sql.FRESHNESS_SQL),
    "stream_daily_event_counts": (runs.stream_daily_event_counts, runs_sql.STREAM_DAILY_EVENT_COUNTS_SQL),
    "stream_event_funnel_counts": (runs.stream_event_funnel_counts, runs_sql.STREAM_EVENT_FUNNEL_COUNTS_SQL),
    "stream_orphan_events": (runs.stream_orphan_events, quality_sql.ORPHAN_EVENTS_SQL),
    "stream_last_event_per_offer": (runs.stream_last_event_per_offer, runs_sql.STREAM_LAST_EVENT_PER_OFFER_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    got = job(spark, path)
    expected = duck(path).sql(sql)
    assert got.columns == expected.columns
    assert bag(got.collect()) == bag(expected.fetchall())


def _approx_ok(got, exact, tolerance):
    return all(
        (e == 0 and g == 0) or (e != 0 and abs(g - e) <= tolerance * e) for g, e in zip(got, exact)
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_people_funnel_within_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = tuple(runs.approx_candidate_funnel_counts(spark, path).first())
    exact = duck(path).sql(funnel_sql.CANDIDATE_FUNNEL_COUNTS_SQL).fetchall()[0]
    assert _approx_ok(got, exact, 0.05)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_delay_quantiles_within_rank_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.transition: r for r in runs.approx_stage_delay_quantiles(spark, path).collect()}
    con = duck(path)
    for name, a, b in (
        ("created_to_sent", "created_timestamp", "sent_timestamp"),
        ("sent_to_viewed", "sent_timestamp", "viewed_timestamp"),
        ("viewed_to_signed", "viewed_timestamp", "signed_timestamp"),
        ("signed_to_accepted", "signed_timestamp", "accepted_timestamp"),
    ):
        delays = sorted(
            r[0]
            for r in con.sql(
                f"SELECT date_diff('microsecond', {a}, {b})::DOUBLE / 3600000000.0::DOUBLE "
                f"FROM offers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
            ).fetchall()
        )
        row = got[name]
        assert row.pairs == len(delays)
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            assert value in delays
            ranks = [i for i, d in enumerate(delays) if d == value]
            target = q * len(delays)
            slack = 0.01 * len(delays) + 1
            assert any(abs(rank - target) <= slack for rank in ranks)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_lag_quantiles_within_rank_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.event_name: r for r in runs.ingest_lag_quantiles(spark, path).collect()}
    rows = duck(path).sql(
        "SELECT event_name, date_diff('microsecond', timestamp, ingested_at)::DOUBLE "
        "/ 3600000000.0::DOUBLE FROM offer_events WHERE timestamp IS NOT NULL"
    ).fetchall()
    lags: dict[str, list[float]] = {}
    for name, lag in rows:
        lags.setdefault(name, []).append(lag)
    assert set(got) == set(lags)
    for name, values in lags.items():
        values.sort()
        row = got[name]
        assert row.events == len(values) and row.max_hours == values[-1]
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            ranks = [i for i, v in enumerate(values) if v == value]
            assert any(abs(rank - q * len(values)) <= 0.01 * len(values) + 1 for rank in ranks)

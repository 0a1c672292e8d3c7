"""Invariants across jobs, and the shape of the physical plans."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from stagewise.plans import runs
from tests.conftest import bag

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [
    "offer_count", "funnel_counts", "funnel_rates", "acceptance_ratio", "funnel_stages",
    "funnel_dropoff", "candidate_funnel_counts", "approx_candidate_funnel_counts",
    "candidate_furthest_stage", "daily_conversion", "weekly_cohort_acceptance",
    "daily_funnel_counts", "weekly_cohort_funnel", "stage_delay_stats",
    "approx_stage_delay_quantiles", "stage_delay_by_cohort_week", "stage_time_order_violations",
    "candidate_offers", "recent_candidate_funnel", "metric_dictionary",
    "interview_status_counts", "interview_kpis", "unscheduled_accepted", "upcoming_interviews",
    "overdue_scheduled_interviews", "orphan_interviews", "weekly_interview_status",
    "duplicate_offers", "missing_hash_offers", "freshness", "last_event_per_offer",
    "orphan_events", "stage_order_violations", "event_integrity", "constraint_audit",
    "duplicate_event_ids", "late_arriving_events", "future_dated_events",
    "duplicate_candidate_emails", "copied_offers", "status_mismatches", "event_funnel_counts",
    "daily_event_volume", "top_event_offers", "event_offer_mismatches", "verify_offers",
    "verify_offer_ids", "sample_sealed_offer", "verification_counts",
    "tampered_offer_contacts", "seal_offers", "derive_offer_status", "offer_event_log",
    "ingest_lag_quantiles", "acceptance_to_interview_hours", "candidate_offer_timeline",
    "offer_reissue_gaps", "interview_outcome_by_acceptance_week", "offer_event_gaps",
    "dashboard_summary", "candidate_time_to_first_offer", "common_offer_paths",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    assert not [n for n in PYTHON_NODES if n in text]
    assert not [n for n in PAIR_NODES if n in text]


def test_filters_reach_the_scan(spark, small):
    text = plan_text(runs.missing_hash_offers(spark, small))
    assert "PushedFilters: [In(offer_status" in text and "IsNull(offer_hash)" in text
    text = plan_text(runs.future_dated_events(spark, small))
    assert "GreaterThan(timestamp" in text


def test_only_needed_columns_are_read(spark, small):
    text = plan_text(runs.funnel_counts(spark, small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("offer_hash" not in line and "offer_id" not in line for line in schema)


def test_daily_and_weekly_counts_sum_to_the_funnel(spark, small):
    total = runs.funnel_counts(spark, small).first()
    daily = runs.daily_funnel_counts(spark, small).agg(*[F.sum(c) for c in
                                                        ("offers", "sent", "viewed", "signed", "accepted")]).first()
    weekly = runs.weekly_cohort_funnel(spark, small).agg(*[F.sum(c) for c in
                                                          ("total_offers", "sent", "viewed", "signed", "accepted")]).first()
    assert tuple(daily) == tuple(total) == tuple(weekly)
    conversion = runs.daily_conversion(spark, small).agg(F.sum("offers_created")).first()[0]
    assert conversion == total.total_offers


def test_counts_sum_to_table_sizes(spark, small):
    offers = runs.scan_table(spark, small).count()
    assert runs.verification_counts(spark, small).agg(F.sum("offers")).first()[0] == offers
    unsigned = runs.scan_table(spark, small).where(F.col("offer_hash").isNull()).count()
    verdicts = {r.status: r.offers for r in runs.verification_counts(spark, small).collect()}
    assert verdicts["UNSIGNED"] == unsigned
    volume = runs.daily_event_volume(spark, small).agg(F.sum("events")).first()[0]
    assert volume == runs._tables(spark, small).offer_events.count()


def test_people_funnel_is_bounded_by_rows(spark, small):
    rows = runs.funnel_counts(spark, small).first()
    people = runs.candidate_funnel_counts(spark, small).first()
    assert all(p <= r for p, r in zip(people, rows))


@pytest.mark.parametrize(
    "name", ["funnel_dropoff", "weekly_cohort_funnel", "constraint_audit", "verify_offers",
             "event_offer_mismatches", "stage_delay_by_cohort_week", "copied_offers",
             "candidate_offer_timeline"]
)
def test_results_do_not_depend_on_partitions_or_zone(spark, data_root, name):
    folder = f"{data_root}/odd"
    job = getattr(runs, name)
    base = bag(job(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = bag(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def _all_plans(spark, job, folder, monkeypatch):
    """The plans of a job's result and of every table it writes on the way."""
    frame, texts = type(spark.range(1)), []
    write = frame.checkpoint

    def recorded(self, *args, **options):
        texts.append(plan_text(self))
        return write(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    last = plan_text(job(spark, folder))
    return "\n".join([*texts, last])


def test_timeline_never_shuffles_by_candidate_alone(spark, small, monkeypatch):
    text = _all_plans(spark, runs.candidate_offer_timeline, small, monkeypatch)
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: ") and "partitioning(" in line]
    # The rows move only by range on the whole sort key, then by slice number.
    assert any("rangepartitioning(candidate_id" in line and "offer_id" in line for line in exchanges)
    assert not [line for line in exchanges if "hashpartitioning(candidate_id" in line]
    assert "BroadcastHashJoin" in text


def test_event_gaps_never_shuffle_by_offer_alone(spark, small, monkeypatch):
    text = _all_plans(spark, runs.offer_event_gaps, small, monkeypatch)
    assert not re.search(r"hashpartitioning\(offer_id#\d+, \d+\)", text)
    assert re.search(r"rangepartitioning\(offer_id#\d+ ASC NULLS FIRST, timestamp", text)

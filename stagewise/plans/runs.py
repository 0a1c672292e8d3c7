"""Named jobs over a folder of offer tables.

Each function takes a session and the folder holding ``candidates``,
``offers``, ``interviews`` and ``offer_events`` as Parquet, runs one job
over the whole tables and returns its result as a DataFrame.  Jobs that
write (stores, exports, bookings, streams) write under a fresh folder in
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators import (
    acceptance,
    cohorts,
    delays,
    events,
    funnel,
    interviews,
    lifecycle,
    offers_view,
    quality,
    reports,
    seals,
    timeline,
)
from stagewise.plans import cleaning, exports, identities, nightly, quarantine, scheduling, validation
from stagewise.schemas import OFFERS_SCHEMA
from stagewise.session import new_run_dir
from stagewise.sources.csv import read_csv
from stagewise.sources.store import OfferStore, load_offer_store as load_store
from stagewise.sources.store import overwrite_tables as overwrite_store
from stagewise.sources.tables import OfferTables, read_table
from stagewise.streaming import jobs as streams
from stagewise.streaming.source import event_stream

# The reporting clock of these jobs: the close of the reporting window, so a
# rerun over the same folder gives the same answer.  Operators themselves
# default to the current time.
REPORT_AS_OF = "2026-07-10 00:00:00"
SLA_HOURS = 24
# Offers are scored in mid-window, while some are open and earlier ones are settled.
SCORING_AS_OF = "2026-06-12 00:00:00"
BOOKING_SEED = 42
# A pattern that only the event table matches: a stream reads what is inside the
# matching paths, so one file and a folder of part files both work.
EVENT_TABLE = "offer_events.parque[t]"
_RUN_ONCE = {"availableNow": True}


def _tables(spark: SparkSession, data_dir: str) -> OfferTables:
    return OfferTables(spark, data_dir)


# Funnel ------------------------------------------------------------------------------


def offer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.offer_count(_tables(spark, data_dir).offers)


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_counts(_tables(spark, data_dir).offers)


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_rates(funnel.funnel_counts(_tables(spark, data_dir).offers))


def acceptance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.acceptance_ratio(_tables(spark, data_dir).offers)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_stages(funnel.funnel_counts(_tables(spark, data_dir).offers))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff(funnel.funnel_counts(_tables(spark, data_dir).offers))


def candidate_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.candidate_funnel_counts(_tables(spark, data_dir).offers)


def approx_candidate_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.approx_candidate_funnel_counts(_tables(spark, data_dir).offers)


def candidate_furthest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return funnel.candidate_furthest_stage(t.candidates, t.offers)


# Cohorts -----------------------------------------------------------------------------


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.daily_conversion(_tables(spark, data_dir).offers)


def weekly_cohort_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.weekly_cohort_acceptance(_tables(spark, data_dir).offers)


def daily_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.daily_funnel_counts(_tables(spark, data_dir).offers)


def weekly_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.weekly_cohort_funnel(_tables(spark, data_dir).offers)


def offer_cumulative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.offer_cumulative_flow(_tables(spark, data_dir).offers)


def offer_acceptance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return acceptance.offer_acceptance_scores(_tables(spark, data_dir).offers, SCORING_AS_OF)


# Stage delays ------------------------------------------------------------------------


def stage_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.stage_delay_stats(_tables(spark, data_dir).offers)


def approx_stage_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_stage_delay_quantiles(_tables(spark, data_dir).offers)


def stage_delay_by_cohort_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.stage_delay_by_cohort_week(_tables(spark, data_dir).offers)


def stage_time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.stage_time_order_violations(_tables(spark, data_dir).offers)


# Offer listings ----------------------------------------------------------------------


def candidate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return offers_view.candidate_offers(t.candidates, t.offers)


def recent_candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return offers_view.recent_candidate_funnel(t.candidates, t.offers)


def metric_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.metric_dictionary(t.offers, t.interviews)


# Interviews --------------------------------------------------------------------------


def interview_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return interviews.interview_status_counts(_tables(spark, data_dir).interviews)


def interview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return interviews.interview_kpis(_tables(spark, data_dir).interviews)


def unscheduled_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return interviews.unscheduled_accepted(t.offers, t.interviews)


def acceptance_to_interview_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return interviews.acceptance_to_interview_hours(t.offers, t.interviews)


def interview_outcome_by_acceptance_week(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return interviews.interview_outcome_by_acceptance_week(t.offers, t.interviews)


def candidate_offer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.candidate_offer_timeline(_tables(spark, data_dir).offers)


def offer_reissue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.offer_reissue_gaps(_tables(spark, data_dir).offers)


def candidate_time_to_first_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return timeline.candidate_time_to_first_offer(t.candidates, t.offers)


def weekly_time_to_first_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return timeline.weekly_time_to_first_offer(t.candidates, t.offers)


def offer_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.offer_event_gaps(_tables(spark, data_dir).offer_events)


def upcoming_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return interviews.upcoming_interviews(t.candidates, t.interviews)


def overdue_scheduled_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return interviews.overdue_scheduled_interviews(
        _tables(spark, data_dir).interviews, REPORT_AS_OF
    )


def orphan_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return interviews.orphan_interviews(t.candidates, t.interviews)


def weekly_interview_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return interviews.weekly_interview_status(_tables(spark, data_dir).interviews)


# Data quality ------------------------------------------------------------------------


def duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_offers(_tables(spark, data_dir).offers)


def missing_hash_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_hash_offers(_tables(spark, data_dir).offers)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness(_tables(spark, data_dir).offer_events, REPORT_AS_OF, SLA_HOURS)


def last_event_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.last_event_per_offer(_tables(spark, data_dir).offer_events)


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.orphan_events(t.candidates, t.offer_events)


def stage_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_order_violations(_tables(spark, data_dir).offers)


def event_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.event_integrity(t.candidates, t.offers, t.offer_events)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.constraint_audit(
        {
            "candidates": t.candidates,
            "offers": t.offers,
            "interviews": t.interviews,
            "offer_events": t.offer_events,
        }
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return validation.run_validation_suite(
        t.candidates, t.offers, t.offer_events, REPORT_AS_OF, SLA_HOURS
    )


def quarantine_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = quarantine.quarantine_offers(t.candidates, t.offers, new_run_dir(spark, "quarantine"))
    return spark.read.parquet(out.quarantine_path)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_ids(_tables(spark, data_dir).offer_events)


def late_arriving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_events(_tables(spark, data_dir).offer_events)


def future_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.future_dated_events(_tables(spark, data_dir).offer_events, REPORT_AS_OF)


def duplicate_candidate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_candidate_emails(_tables(spark, data_dir).candidates)


def copied_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.copied_offers(_tables(spark, data_dir).offers)


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.status_mismatches(_tables(spark, data_dir).offers)


# Event log ---------------------------------------------------------------------------


def event_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_funnel_counts(_tables(spark, data_dir).offer_events)


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.daily_event_volume(_tables(spark, data_dir).offer_events)


def top_event_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.top_event_offers(_tables(spark, data_dir).offer_events)


def stalled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return events.stalled_offers(t.offers, t.offer_events, REPORT_AS_OF, stale_hours=24)


def common_offer_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.common_offer_paths(_tables(spark, data_dir).offer_events)


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.ingest_lag_quantiles(_tables(spark, data_dir).offer_events)


def event_offer_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return events.event_offer_mismatches(t.offers, t.offer_events)


# Seals -------------------------------------------------------------------------------


def verify_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return seals.verify_offers(_tables(spark, data_dir).offers)


def verify_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for every offer id the event log names, NOT_FOUND for ids with no offer."""
    t = _tables(spark, data_dir)
    requested = t.offer_events.where(F.col("offer_id").isNotNull()).select("offer_id").distinct()
    return seals.verify_offer_ids(t.offers, requested)


def sample_sealed_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    return seals.sample_sealed_offer(_tables(spark, data_dir).offers)


def verification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return seals.verification_counts(_tables(spark, data_dir).offers)


def tampered_offer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return seals.tampered_offer_contacts(t.candidates, t.offers)


def explain_tampered_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return seals.explain_tampered_offers(t.offers, t.offer_events)


def seal_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return seals.seal_offers(_tables(spark, data_dir).offers)


# Lifecycle ---------------------------------------------------------------------------


def derive_offer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.derive_offer_status(_tables(spark, data_dir).offers)


def offer_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return lifecycle.offer_event_log(t.offers, t.interviews)


# Store, exports and scheduling -------------------------------------------------------


def _fresh_store(spark: SparkSession, label: str) -> OfferStore:
    return OfferStore(
        spark, f"{label}_{uuid.uuid4().hex[:12]}", location=new_run_dir(spark, label)
    )


def load_offer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _fresh_store(spark, "offer_store")
    return load_store(store, _tables(spark, data_dir))


def overwrite_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a store, then replace all four tables again: the counts show nothing was appended."""
    store = _fresh_store(spark, "offer_store")
    tables = _tables(spark, data_dir)
    load_store(store, tables)
    return overwrite_store(store, tables)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offers")


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_tables_csv(_tables(spark, data_dir), new_run_dir(spark, "csv_export"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "csv_round_trip")
    exports.export_tables_csv(_tables(spark, data_dir), out, names=("offers",))
    return read_csv(spark, f"{out}/offers", OFFERS_SCHEMA)


def export_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = exports.export_acceptance_report(
        t.candidates, t.offers, new_run_dir(spark, "acceptance_report")
    )
    return read_csv(spark, path, exports.REPORT_SCHEMA)


def export_full_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = exports.export_acceptance_report(
        t.candidates, t.offers, new_run_dir(spark, "full_acceptance_report"), limit=None
    )
    return read_csv(spark, path, exports.REPORT_SCHEMA)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.dashboard_summary(
        t.candidates, t.offers, t.interviews, t.offer_events, REPORT_AS_OF, SLA_HOURS
    )


def export_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = exports.export_dashboard_summary(
        t.candidates,
        t.offers,
        t.interviews,
        t.offer_events,
        new_run_dir(spark, "dashboard_summary"),
        REPORT_AS_OF,
        SLA_HOURS,
    )
    return read_csv(spark, path, exports.DASHBOARD_SCHEMA)


def _interview_store(spark: SparkSession, data_dir: str, label: str) -> OfferStore:
    """A store to book interviews in: only the table that bookings are added to is copied."""
    store = _fresh_store(spark, label)
    store.create_tables()
    store.replace("interviews", _tables(spark, data_dir).interviews)
    return store


def auto_schedule_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _interview_store(spark, data_dir, "booking_store")
    offers = _tables(spark, data_dir).offers
    created = scheduling.auto_schedule_interviews(store, BOOKING_SEED, offers)
    return spark.createDataFrame([(created,)], "interviews_created bigint")


def scheduler_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _interview_store(spark, data_dir, "scheduler_store")
    offers = _tables(spark, data_dir).offers
    return scheduling.scheduler_run(store, BOOKING_SEED, offers).status_counts


def nightly_offer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_offer_run(
        _fresh_store(spark, "nightly_store"),
        _tables(spark, data_dir),
        new_run_dir(spark, "nightly_reports"),
        REPORT_AS_OF,
        SLA_HOURS,
        BOOKING_SEED,
    )


def repair_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    path = cleaning.repair_offers(_tables(spark, data_dir), new_run_dir(spark, "repaired"))
    return spark.read.parquet(path)


def clean_offer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_offer_store(_tables(spark, data_dir), new_run_dir(spark, "cleaned"))


def merge_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.merge_duplicate_candidates(
        _tables(spark, data_dir), new_run_dir(spark, "merged_candidates")
    )


def pseudonymise_offer_store(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The offers of a pseudonymised copy; without a secret of its own a run can't be matched with any other."""
    path = identities.pseudonymise_offer_store(
        _tables(spark, data_dir), new_run_dir(spark, "pseudonyms"), secret or secrets.token_hex(32)
    )
    return read_table(spark, path, "offers")


# Streams -----------------------------------------------------------------------------


def _events_arriving(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_stream(spark, f"{data_dir.rstrip('/')}/{EVENT_TABLE}")


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "event_ingest")
    query = streams.start_event_ingest(
        _events_arriving(spark, data_dir), out, f"{out}/_checkpoint", _RUN_ONCE
    )
    query.awaitTermination()
    streams.compact_ingested_events(spark, out)
    return streams.read_ingested_events(spark, out)


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "freshness_monitor")
    query = streams.start_freshness_monitor(
        _events_arriving(spark, data_dir),
        f"{out}/verdict",
        f"{out}/_checkpoint",
        REPORT_AS_OF,
        SLA_HOURS,
        _RUN_ONCE,
    )
    query.awaitTermination()
    return streams.read_parquet(spark, f"{out}/verdict")


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "daily_event_counts")
    query = streams.start_daily_event_counts(
        _events_arriving(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint", 48, _RUN_ONCE
    )
    query.awaitTermination()
    return streams.read_parquet(spark, f"{out}/counts")


def stream_event_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "event_funnel")
    query = streams.start_event_funnel_counts(
        _events_arriving(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint", _RUN_ONCE
    )
    query.awaitTermination()
    return streams.read_parquet(spark, f"{out}/counts")


def stream_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "orphan_alerts")
    query = streams.start_orphan_event_alerts(
        _events_arriving(spark, data_dir),
        _tables(spark, data_dir).candidates,
        f"{out}/orphans",
        f"{out}/_checkpoint",
        _RUN_ONCE,
    )
    query.awaitTermination()
    return streams.read_orphan_alerts(spark, f"{out}/orphans")


def stream_last_event_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "last_event")
    query = streams.start_last_event_upserts(
        _events_arriving(spark, data_dir), f"{out}/table", f"{out}/_checkpoint", _RUN_ONCE
    )
    query.awaitTermination()
    streams.compact_last_event_table(spark, f"{out}/table")
    return streams.read_last_event_table(spark, f"{out}/table")


def stream_offer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "live_offers")
    query = streams.start_offer_table_upserts(
        _events_arriving(spark, data_dir), f"{out}/table", f"{out}/_checkpoint", _RUN_ONCE
    )
    query.awaitTermination()
    streams.compact_offer_table(spark, f"{out}/table")
    return streams.read_offer_table(spark, f"{out}/table")

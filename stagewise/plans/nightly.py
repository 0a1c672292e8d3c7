"""The nightly run: load the store, check it, book interviews and export the reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stagewise.plans import exports
from stagewise.plans.scheduling import auto_schedule_interviews
from stagewise.plans.validation import run_validation_suite
from stagewise.sources.csv import read_csv
from stagewise.sources.store import OfferStore, load_offer_store

log = logging.getLogger(__name__)

RUN_DDL = (
    "offers_loaded bigint, overall_status string, interviews_created bigint, "
    "report_rows bigint, interviews_scheduled bigint"
)


def nightly_offer_run(
    store: OfferStore,
    tables,
    reports_dir: str,
    as_of=None,
    sla_hours: int | None = None,
    seed: int | str = 42,
) -> DataFrame:
    """Run the jobs in order, each on the store as the one before left it; return what came out.

    A failed check is reported and stops nothing: the reports carry the same
    verdict.  A second run on the same ``tables`` replaces the store and both
    reports and returns the same row, also after a run that broke off.
    """
    loaded = {r.table_name: r.row_count for r in load_offer_store(store, tables).collect()}
    candidates, offers, events = (store.table(n) for n in ("candidates", "offers", "offer_events"))
    checked = run_validation_suite(candidates, offers, events, as_of, sla_hours).first()
    if checked.overall_status != "PASS":
        log.warning("the offer store needs attention; the run goes on")
    created = auto_schedule_interviews(store, seed)
    report = exports.export_acceptance_report(
        candidates, offers, f"{reports_dir}/acceptance_report", limit=None
    )
    dashboard = exports.export_dashboard_summary(
        candidates,
        offers,
        store.table("interviews"),
        events,
        f"{reports_dir}/dashboard_summary",
        as_of,
        sla_hours,
    )
    spark = store.spark
    row = (
        loaded["offers"],
        checked.overall_status,
        created,
        read_csv(spark, report, exports.REPORT_SCHEMA).count(),
        read_csv(spark, dashboard, exports.DASHBOARD_SCHEMA).first().interviews_scheduled,
    )
    log.info("nightly run: %s", row)
    return spark.createDataFrame([row], RUN_DDL)

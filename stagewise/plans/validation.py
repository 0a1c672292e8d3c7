"""The data-quality suite as one job that records its verdict in the job log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stagewise.operators.reports import validation_summary

log = logging.getLogger(__name__)


def run_validation_suite(
    candidates: DataFrame,
    offers: DataFrame,
    offer_events: DataFrame,
    as_of=None,
    sla_hours: int | None = None,
) -> DataFrame:
    """Compute the validation summary once, log it, and return it as a one-row DataFrame."""
    summary = validation_summary(candidates, offers, offer_events, as_of, sla_hours)
    row = summary.first()
    log.info("validation summary: %s", row.asDict(recursive=True))
    return summary.sparkSession.createDataFrame([row], summary.schema)

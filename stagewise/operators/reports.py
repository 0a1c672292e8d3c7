"""Headline rows: the metric dictionary and the dashboard summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.calendar import to_ntz
from stagewise.operators.funnel import RATE_DEFINITIONS, rate_columns, stage_count_columns
from stagewise.operators.interviews import KPI_COLUMNS
from stagewise.operators.quality import (
    SEALED_STATUSES,
    event_quality_counts,
    freshness_columns,
    integrity_verdict,
)
from stagewise.operators.rows import one_row, stack_rows
from stagewise.functions.rounding import rate_pct

# What to run next when a headline figure moves: (metric, value column, next step).
_NEXT_STEPS = (
    ("Total Offers", "total_offers", "On a sudden change, run duplicate_offers and daily_funnel_counts."),
    ("Send Rate %", "send_rate_pct", "On a drop, list the offers that wait with stage_delay_stats."),
    ("View Rate %", "view_rate_pct", "On a drop, find the weeks concerned with weekly_cohort_funnel."),
    ("Sign Rate %", "sign_rate_pct", "On a drop, see how long signing takes with stage_delay_by_cohort_week."),
    ("Acceptance Rate %", "acceptance_rate_pct", "On a drop, compare creation weeks with weekly_cohort_acceptance."),
    (
        "Overall Offer->Acceptance %",
        "overall_offer_to_acceptance_pct",
        "On a drop, find the stage that loses offers with funnel_dropoff.",
    ),
    ("Interview Scheduled Count", "interviews_total", "If it lags behind acceptances, run scheduler_run."),
    ("Interview Completion Rate", "completion_rate_pct", "On a drop, run weekly_interview_status and overdue_scheduled_interviews."),
)
_SOURCES = {
    "total_offers": "count of offers",
    **{column: f"offers: 100 * {part} / {whole}" for column, part, whole in RATE_DEFINITIONS},
    "interviews_total": "count of interviews",
    "completion_rate_pct": "interviews: 100 * interviews_completed / interviews_total",
}

# The eight headline metrics: (name, source, decision, value column).
METRICS = tuple((name, _SOURCES[column], step, column) for name, column, step in _NEXT_STEPS)


def _interview_counts(interviews: DataFrame) -> DataFrame:
    status = F.col("interview_status")
    return interviews.agg(
        *[F.count_if(status == F.lit(value)).alias(name) for name, value in KPI_COLUMNS],
        F.count(F.lit(1)).alias("interviews_total"),
    )


def metric_dictionary(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """The eight headline metrics with their source, the decision each informs, and the value."""
    row = one_row(offers.agg(*stage_count_columns()), _interview_counts(interviews))
    values = row.select(
        "total_offers",
        *rate_columns(),
        "interviews_total",
        rate_pct(F.col("interviews_completed"), F.col("interviews_total")).alias(
            "completion_rate_pct"
        ),
    )
    rows = [
        {
            "metric": F.lit(name),
            "source": F.lit(source),
            "decision": F.lit(decision),
            "value": F.col(column).cast("double"),
        }
        for name, source, decision, column in METRICS
    ]
    return stack_rows(values, rows)


def offer_quality_counts(offers: DataFrame) -> DataFrame:
    """One pass over offers: funnel counts plus the two row-level quality counts."""
    return offers.agg(
        *stage_count_columns(),
        F.count_if(
            F.col("offer_status").isin(*SEALED_STATUSES) & F.col("offer_hash").isNull()
        ).alias("null_hash_signed_offers_flagged"),
        F.count_if(
            F.col("accepted_timestamp").isNotNull() & F.col("signed_timestamp").isNull()
        ).alias("stage_order_violations"),
    )


def duplicate_candidate_count(offers: DataFrame) -> DataFrame:
    """How many candidate ids (NULL counted as one) hold more than one offers row."""
    return (
        offers.groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_candidates_flagged"))
    )


def quality_row(
    candidates: DataFrame,
    offers: DataFrame,
    offer_events: DataFrame,
    interviews: DataFrame | None = None,
) -> DataFrame:
    """Every global count the summaries need, from one aggregate per table, as one row."""
    frames = [
        offer_quality_counts(offers),
        duplicate_candidate_count(offers),
        event_quality_counts(candidates, offer_events),
    ]
    if interviews is not None:
        frames.append(_interview_counts(interviews))
    return one_row(*frames)


def _freshness_struct(as_of, sla_hours) -> F.Column:
    return F.struct(
        *freshness_columns(F.col("last_event_time"), F.col("total_events"), as_of, sla_hours)
    )


def _integrity_struct() -> F.Column:
    return F.struct(
        F.col("orphan_events").alias("orphan_events"),
        F.col("stage_order_violations").alias("stage_order_violations"),
        integrity_verdict(F.col("orphan_events"), F.col("stage_order_violations")).alias("status"),
    )


def _overall(duplicates, missing, freshness, integrity) -> F.Column:
    ok = (
        (duplicates == 0)
        & (missing == 0)
        & (freshness["status"] == F.lit("PASS"))
        & (integrity["status"] == F.lit("PASS"))
    )
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("ATTENTION_NEEDED"))


def validation_summary(
    candidates: DataFrame,
    offers: DataFrame,
    offer_events: DataFrame,
    as_of=None,
    sla_hours: int | None = None,
) -> DataFrame:
    """One row: duplicate candidates, unsealed signed offers, freshness, integrity, overall verdict.

    Seals are not verified here and the constraint audit takes no part.
    """
    row = quality_row(candidates, offers, offer_events)
    checks = row.select(
        "duplicate_candidates_flagged",
        "null_hash_signed_offers_flagged",
        _freshness_struct(as_of, sla_hours).alias("freshness"),
        _integrity_struct().alias("event_integrity"),
    )
    return checks.withColumn(
        "overall_status",
        _overall(
            F.col("duplicate_candidates_flagged"),
            F.col("null_hash_signed_offers_flagged"),
            F.col("freshness"),
            F.col("event_integrity"),
        ),
    )


DASHBOARD_COLUMNS = (
    ("total_offers", "sent", "viewed", "signed", "accepted")
    + tuple(name for name, _, _ in RATE_DEFINITIONS)
    + tuple(name for name, _ in KPI_COLUMNS)
    + ("data_quality_status", "freshness_status", "generated_at")
)


def dashboard_summary(
    candidates: DataFrame,
    offers: DataFrame,
    interviews: DataFrame,
    offer_events: DataFrame,
    as_of=None,
    sla_hours: int | None = None,
) -> DataFrame:
    """The 17-column headline row: funnel counts and rates, interview counts, verdicts, time."""
    row = quality_row(candidates, offers, offer_events, interviews)
    freshness = _freshness_struct(as_of, sla_hours)
    overall = _overall(
        F.col("duplicate_candidates_flagged"),
        F.col("null_hash_signed_offers_flagged"),
        freshness,
        _integrity_struct(),
    )
    return row.select(
        "total_offers",
        "sent",
        "viewed",
        "signed",
        "accepted",
        *rate_columns(),
        *[name for name, _ in KPI_COLUMNS],
        overall.alias("data_quality_status"),
        freshness["status"].alias("freshness_status"),
        to_ntz(as_of).alias("generated_at"),
    )

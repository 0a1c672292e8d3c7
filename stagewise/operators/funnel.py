"""Funnel counts, conversion rates and drop-off over the offers table.

A stage is reached when its timestamp is not NULL.  Stages are counted on
their own, per stored row: an offer accepted without a signed time still
counts as accepted, and a row stored twice counts twice, so drop-off can be
negative and a rate can pass 100.  None of this is clamped.

All counts come from one pass over ``offers`` with a partial aggregate on
every task; only one row per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.rounding import pct, rate_pct, round_cents
from stagewise.operators.rows import stack_rows
from stagewise.schemas import OFFER_STAGES, Stage

FUNNEL_COUNT_COLUMNS = ("total_offers", "sent", "viewed", "signed", "accepted")

# Each rate as (output column, numerator, denominator) over the funnel counts.
RATE_DEFINITIONS = (
    ("send_rate_pct", "sent", "total_offers"),
    ("view_rate_pct", "viewed", "sent"),
    ("sign_rate_pct", "signed", "viewed"),
    ("acceptance_rate_pct", "accepted", "signed"),
    ("overall_offer_to_acceptance_pct", "accepted", "total_offers"),
)


def stage_count_columns(stages: tuple[Stage, ...] = OFFER_STAGES) -> list:
    """Aggregate expressions: all rows, then the rows reaching each later stage."""
    exprs = [F.count(F.lit(1)).alias("total_offers")]
    exprs += [F.count(F.col(s.column)).alias(s.key) for s in stages[1:]]
    return exprs


def rate_columns() -> list:
    """The five conversion rates as columns over funnel count columns."""
    return [rate_pct(F.col(num), F.col(den)).alias(name) for name, num, den in RATE_DEFINITIONS]


def offer_count(offers: DataFrame) -> DataFrame:
    """One row: the number of offers rows and whether there are any."""
    return offers.agg(F.count(F.lit(1)).alias("total_offers")).select(
        "total_offers", (F.col("total_offers") > 0).alias("has_data")
    )


def has_offers(offers: DataFrame) -> bool:
    """Whether there is any offer row, for choosing what to show; reads at most one row."""
    return not offers.isEmpty()


def funnel_counts(offers: DataFrame) -> DataFrame:
    """One row: all offers rows, then the rows reaching sent, viewed, signed and accepted."""
    return offers.agg(*stage_count_columns())


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Stage-to-stage conversion percentages from a ``funnel_counts`` row; 0.0 on a zero base."""
    return counts.select(*rate_columns())


def acceptance_ratio(offers: DataFrame) -> DataFrame:
    """Accepted rows over signed rows, unrounded; NULL when nothing is signed."""
    return offers.agg(
        F.try_divide(
            F.count("accepted_timestamp").cast("double"), F.count("signed_timestamp").cast("double")
        ).alias("acceptance_rate")
    )


def funnel_stages(counts: DataFrame) -> DataFrame:
    """Five ordered rows for the funnel chart, each with its share of the first stage."""
    rows = [
        {
            "stage_order": F.lit(i + 1),
            "stage": F.lit(stage.event_name),
            "count": F.col(column),
            "pct_of_initial": round_cents(pct(F.col(column), F.col("total_offers"))),
        }
        for i, (stage, column) in enumerate(zip(OFFER_STAGES, FUNNEL_COUNT_COLUMNS))
    ]
    return stack_rows(counts, rows)


def funnel_dropoff(counts: DataFrame) -> DataFrame:
    """Loss against the previous stage, as a count and a percentage of the previous count."""
    rows = []
    for i, (stage, column) in enumerate(zip(OFFER_STAGES, FUNNEL_COUNT_COLUMNS)):
        if i == 0:
            loss = F.lit(None).cast("bigint")
            loss_pct = F.lit(None).cast("double")
        else:
            previous = F.col(FUNNEL_COUNT_COLUMNS[i - 1])
            loss = previous - F.col(column)
            loss_pct = round_cents(pct(loss, previous))
        rows.append(
            {
                "stage_order": F.lit(i + 1),
                "stage": F.lit(stage.label),
                "count": F.col(column),
                "dropoff_from_prev": loss,
                "dropoff_pct": loss_pct,
            }
        )
    return stack_rows(counts, rows)


def _reached_by_candidate(offers: DataFrame) -> DataFrame:
    """One row per non-NULL candidate: whether any of their rows reached each later stage.

    The partial aggregate folds a candidate's rows on every task before the
    shuffle, so a candidate holding many rows sends one row per task.
    """
    return (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(*[F.bool_or(F.col(s.column).isNotNull()).alias(s.key) for s in OFFER_STAGES[1:]])
    )


CANDIDATE_COUNT_COLUMNS = (
    "candidates_offered",
    "candidates_sent",
    "candidates_viewed",
    "candidates_signed",
    "candidates_accepted",
)


def candidate_funnel_counts(offers: DataFrame) -> DataFrame:
    """The funnel in people: distinct candidates reaching each stage with any of their offers."""
    per_candidate = _reached_by_candidate(offers)
    return per_candidate.agg(
        F.count(F.lit(1)).alias(CANDIDATE_COUNT_COLUMNS[0]),
        *[
            F.count_if(F.col(s.key)).alias(name)
            for s, name in zip(OFFER_STAGES[1:], CANDIDATE_COUNT_COLUMNS[1:])
        ],
    )


def approx_candidate_funnel_counts(offers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``candidate_funnel_counts`` from HyperLogLog sketches, without shuffling candidates.

    Each task folds its rows into five DataSketches HLL sketches and only the
    sketches are merged, so the cost does not grow with the number of
    distinct candidates.  ``lg_config_k=14`` gives a relative standard error
    of about 0.8%.  The sketch is an object updated in constant time per
    row, unlike ``approx_count_distinct``, whose fixed-width buffer of
    registers is rewritten on every row at fine error bounds.
    """
    cid = F.col("candidate_id")

    def distinct(values):
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_config_k))

    exprs = [distinct(cid).alias(CANDIDATE_COUNT_COLUMNS[0])]
    for stage, name in zip(OFFER_STAGES[1:], CANDIDATE_COUNT_COLUMNS[1:]):
        exprs.append(distinct(F.when(F.col(stage.column).isNotNull(), cid)).alias(name))
    return offers.agg(*exprs)


def _furthest_stage_rank() -> F.Column:
    """1 for a row that exists, up to 5 for a row with an accepted time."""
    ranks = [F.lit(1)] + [
        F.when(F.col(s.column).isNotNull(), F.lit(i + 1)) for i, s in enumerate(OFFER_STAGES) if i
    ]
    return F.greatest(*ranks)


def candidate_furthest_stage(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Per candidate: their offers rows and the furthest stage any of them reached."""
    per_candidate = (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("offers"), F.max(_furthest_stage_rank()).alias("rank"))
    )
    labels = F.array(*[F.lit(s.label) for s in OFFER_STAGES])
    return candidates.select("candidate_id", "full_name").join(
        per_candidate, "candidate_id", "left"
    ).select(
        "candidate_id",
        "full_name",
        F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
        F.when(F.col("rank").isNotNull(), F.element_at(labels, F.col("rank"))).alias(
            "furthest_stage"
        ),
    )

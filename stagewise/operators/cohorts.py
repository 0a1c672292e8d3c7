"""Funnel counts and acceptance per creation day and per creation week.

An offer belongs to the day (or week) it was created, whenever its later
stages happened.  Days without offers are absent, and a NULL creation time
forms its own group, sorted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.functions.calendar import monday_week_label
from stagewise.functions.rounding import pct, round_cents_scaled
from stagewise.operators.funnel import rate_columns, stage_count_columns
from stagewise.schemas import OFFER_STAGES


def _creation_day() -> F.Column:
    return F.to_date(F.col("created_timestamp"))


def _creation_week() -> F.Column:
    return monday_week_label(_creation_day())


def daily_conversion(offers: DataFrame) -> DataFrame:
    """Offers created per day, how many were ever accepted, and the day's acceptance percentage."""
    daily = offers.groupBy(_creation_day().alias("day")).agg(
        F.count(F.lit(1)).alias("offers_created"),
        F.count("accepted_timestamp").alias("offers_accepted"),
    )
    return daily.select(
        "day",
        "offers_created",
        "offers_accepted",
        round_cents_scaled(pct(F.col("offers_accepted"), F.col("offers_created"))).alias(
            "acceptance_rate_pct"
        ),
    ).orderBy(F.col("day").asc_nulls_first())


def weekly_cohort_acceptance(offers: DataFrame) -> DataFrame:
    """Offers and acceptances per creation-week cohort (Monday weeks), with its percentage."""
    weekly = offers.groupBy(_creation_week().alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("total_offers"),
        F.count("accepted_timestamp").alias("accepted"),
    )
    return weekly.select(
        "cohort_week",
        "total_offers",
        "accepted",
        round_cents_scaled(pct(F.col("accepted"), F.col("total_offers"))).alias(
            "acceptance_rate_pct"
        ),
    ).orderBy(F.col("cohort_week").asc_nulls_first())


def daily_funnel_counts(offers: DataFrame) -> DataFrame:
    """Funnel stage counts per creation day."""
    return (
        offers.groupBy(_creation_day().alias("day"))
        .agg(*stage_count_columns())
        .withColumnRenamed("total_offers", "offers")
    )


def weekly_cohort_funnel(offers: DataFrame) -> DataFrame:
    """Full funnel counts and conversion rates per creation-week cohort."""
    weekly = offers.groupBy(_creation_week().alias("cohort_week")).agg(*stage_count_columns())
    return weekly.select(
        "cohort_week", "total_offers", "sent", "viewed", "signed", "accepted", *rate_columns()
    )


def offer_cumulative_flow(offers: DataFrame) -> DataFrame:
    """Per day on which anything happened: the offers rows that had reached each stage by its end.

    Times fold to one row per day first, and only those rows meet in the
    window that adds them up.
    """
    reached = F.array(
        *[
            F.struct(F.lit(s.key).alias("stage"), F.to_date(s.column).alias("day"))
            for s in OFFER_STAGES
        ]
    )
    daily = (
        offers.select(F.inline(reached))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*[F.count_if(F.col("stage") == s.key).alias(s.key) for s in OFFER_STAGES])
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", *[F.sum(s.key).over(so_far).alias(s.key) for s in OFFER_STAGES])

"""Score open offers with the chance that they will still be accepted.

Offers that stay in one stage for long are rarely accepted, and how long is
long differs by stage.  So the model is a table, learned from earlier offers:
of those that were still waiting in a stage after so many hours, how many were
accepted in the end?  An open offer gets the share that belongs to its stage
and its wait.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.functions.calendar import hours_between, to_ntz
from stagewise.schemas import OFFER_STAGES

_OPEN_STAGES = OFFER_STAGES[:-1]
#: Waits from this many hours on count as equally long.
LONGEST_WAIT = 30 * 24
#: Offers that entered a stage less than this many hours ago may still be
#: accepted, so nothing is learned from them.
SETTLED_HOURS = 10 * 24
#: The learned share starts from the overall one, as if this many offers had shown it.
PRIOR_OFFERS = 2.0


def known_offers(offers: DataFrame, as_of) -> DataFrame:
    """One row per offer created before ``as_of``, with the stage times known by then.

    Status and seal are left out: they may tell what happened later.
    """
    clock = to_ntz(as_of)
    known = [F.min(F.when(F.col(s.column) < clock, F.col(s.column))).alias(s.key) for s in OFFER_STAGES]
    return offers.groupBy("offer_id").agg(*known).where(F.col("created").isNotNull())


def _wait(start: Column, end: Column) -> Column:
    """Whole hours, between zero and the longest wait."""
    return F.least(F.greatest(F.floor(hours_between(start, end)), F.lit(0)), F.lit(LONGEST_WAIT))


def stage_outcomes(known: DataFrame, as_of) -> DataFrame:
    """``stage, wait, waiting, accepted``: offers that were in a stage for ``wait`` hours or more.

    ``accepted`` counts those of them that were accepted later on.  The table
    has at most one row per stage and hour.
    """
    clock = to_ntz(as_of)
    visits = []
    for number, stage in enumerate(_OPEN_STAGES):
        later = [F.col(s.key) for s in OFFER_STAGES[number + 1 :]]
        left = F.least(*later, clock)
        visits.append(
            F.struct(
                F.lit(stage.label).alias("stage"),
                F.when(
                    hours_between(F.col(stage.key), clock) >= SETTLED_HOURS, _wait(F.col(stage.key), left)
                ).alias("wait"),
            )
        )
    ended = (
        known.select(F.col("accepted").isNotNull().cast("int").alias("accepted"), F.inline(F.array(*visits)))
        .where(F.col("wait").isNotNull())
        .groupBy("stage", "wait")
        .agg(F.count(F.lit(1)).alias("waiting"), F.sum("accepted").alias("accepted"))
    )
    longer = (
        Window.partitionBy("stage").orderBy(F.desc("wait")).rowsBetween(Window.unboundedPreceding, 0)
    )
    return ended.select(
        "stage",
        "wait",
        F.sum("waiting").over(longer).alias("waiting"),
        F.sum("accepted").over(longer).alias("accepted"),
    )


def offer_acceptance_scores(offers: DataFrame, as_of=None) -> DataFrame:
    """Per offer still open at ``as_of``: its furthest stage and its chance of being accepted.

    Only what was known at ``as_of`` is used, for learning and for scoring.
    Without any settled offer to learn from, every chance is one half.
    """
    clock = to_ntz(as_of)
    known = known_offers(offers, as_of)
    furthest = reduce(
        lambda otherwise, s: F.when(
            F.col(s.key).isNotNull(), F.struct(F.lit(s.label).alias("stage"), F.col(s.key).alias("since"))
        ).otherwise(otherwise),
        _OPEN_STAGES[1:],
        F.struct(F.lit(_OPEN_STAGES[0].label).alias("stage"), F.col("created").alias("since")),
    )
    waiting = known.where(F.col("accepted").isNull()).select("offer_id", furthest.alias("at"))
    waiting = waiting.select("offer_id", "at.stage", _wait(F.col("at.since"), clock).alias("wait"))
    outcomes = stage_outcomes(known, as_of)
    overall = F.sum("accepted").over(Window.partitionBy()) / F.sum("waiting").over(Window.partitionBy())
    learned = outcomes.select(
        "stage",
        F.col("wait").alias("upto"),
        ((F.col("accepted") + PRIOR_OFFERS * overall) / (F.col("waiting") + PRIOR_OFFERS)).alias("chance"),
    )
    # A wait takes the row of the next longer one seen; beyond the longest, nobody was accepted.
    hours = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_WAIT))).alias("wait")
    grid = learned.select("stage").distinct().select("stage", hours)
    ahead = Window.partitionBy("stage").orderBy("wait").rowsBetween(0, Window.unboundedFollowing)
    chances = grid.join(
        learned.withColumnRenamed("upto", "wait"), ["stage", "wait"], "left"
    ).select(
        "stage",
        "wait",
        F.coalesce(F.first("chance", ignorenulls=True).over(ahead), F.lit(0.0)).alias("chance"),
    )
    return waiting.join(F.broadcast(chances), ["stage", "wait"], "left").select(
        "offer_id",
        F.col("stage").alias("furthest_stage"),
        F.coalesce("chance", F.lit(0.5)).alias("acceptance_probability"),
    )

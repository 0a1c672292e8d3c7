"""Data-quality checks over the offer tables.

Each check returns the offending rows (or one row of counts) as a lazy
DataFrame.  Values compare exactly: case and spaces matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.calendar import hours_between, micros_between, to_ntz
from stagewise.functions.rounding import round_cents
from stagewise.operators.rows import one_row, stack_rows
from stagewise.schemas import DECLARED_CONSTRAINTS, TABLE_SCHEMAS
from stagewise.session import work_root

DEFAULT_SLA_HOURS = 24
NO_EVENTS_REASON = "No events found in pipeline."
SEALED_STATUSES = ("Signed", "Accepted")


def duplicate_offers(offers: DataFrame) -> DataFrame:
    """Candidates with more than one offers row, most first; NULL ids form one group."""
    return (
        offers.groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("offer_count"))
        .where(F.col("offer_count") > 1)
        .orderBy(F.col("offer_count").desc())
    )


def missing_hash_offers(offers: DataFrame) -> DataFrame:
    """Offers marked exactly Signed or Accepted that carry no seal."""
    return offers.where(
        F.col("offer_status").isin(*SEALED_STATUSES) & F.col("offer_hash").isNull()
    ).select("offer_id", "candidate_id", "offer_status", "offer_hash", "signed_timestamp")


def freshness_columns(
    last_event_time: F.Column, total_events: F.Column, as_of=None, sla_hours: int | None = None
) -> list[F.Column]:
    """The freshness verdict's six columns from the newest event time and the event count."""
    sla = int(sla_hours) if sla_hours else DEFAULT_SLA_HOURS
    clock = to_ntz(as_of)
    last = last_event_time
    age_micros = micros_between(last, clock)
    return [
        F.when(last.isNull(), F.lit("FAIL"))
        .when(age_micros <= F.lit(sla * 3_600_000_000), F.lit("PASS"))
        .otherwise(F.lit("STALE"))
        .alias("status"),
        last.alias("last_event_time"),
        round_cents(hours_between(last, clock)).alias("age_hours"),
        F.lit(sla).cast("int").alias("sla_hours"),
        total_events.cast("bigint").alias("total_events"),
        F.when(last.isNull(), F.lit(NO_EVENTS_REASON)).cast("string").alias("reason"),
    ]


def freshness_from_totals(totals: DataFrame, as_of=None, sla_hours: int | None = None) -> DataFrame:
    """The freshness verdict from a row of ``last_event_time`` and ``total_events``."""
    return totals.select(
        *freshness_columns(F.col("last_event_time"), F.col("total_events"), as_of, sla_hours)
    )


def event_quality_counts(candidates: DataFrame, offer_events: DataFrame) -> DataFrame:
    """One pass over the event log: newest event time, all rows, and orphan rows.

    Events are folded to one row per candidate before the join, on every task
    first, so a candidate with a large share of the log is one row in it.
    """
    known = candidates.select("candidate_id").distinct().withColumn("known", F.lit(True))
    folded = offer_events.groupBy("candidate_id").agg(
        F.max("timestamp").alias("newest"), F.count(F.lit(1)).alias("events")
    )
    orphaned = F.when(F.col("known").isNull(), F.col("events")).otherwise(F.lit(0))
    return folded.join(known, "candidate_id", "left").agg(
        F.max("newest").alias("last_event_time"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.coalesce(F.sum(orphaned), F.lit(0)).alias("orphan_events"),
    )


def event_totals(offer_events: DataFrame) -> DataFrame:
    return offer_events.agg(
        F.max("timestamp").alias("last_event_time"), F.count(F.lit(1)).alias("total_events")
    )


def freshness(offer_events: DataFrame, as_of=None, sla_hours: int | None = None) -> DataFrame:
    """Age of the newest event against an SLA: PASS, STALE, or FAIL when no event has a time.

    The unrounded age is compared with ``<=``; an event dated after the clock
    gives a negative age and passes.  An SLA of 0 or None means 24 hours.
    """
    return freshness_from_totals(event_totals(offer_events), as_of, sla_hours)


def last_event_per_offer(offer_events: DataFrame) -> DataFrame:
    """The newest event time per offer id named in the log; NULL ids form one row."""
    return offer_events.groupBy("offer_id").agg(F.max("timestamp").alias("last_event_time"))


def orphan_events(candidates: DataFrame, offer_events: DataFrame) -> DataFrame:
    """Events whose candidate id is NULL or names no candidate; offer ids are not checked."""
    return offer_events.join(
        candidates.select("candidate_id"), "candidate_id", "left_anti"
    ).select(*TABLE_SCHEMAS["offer_events"].fieldNames())


def _accepted_unsigned() -> F.Column:
    return F.col("accepted_timestamp").isNotNull() & F.col("signed_timestamp").isNull()


def stage_order_violations(offers: DataFrame) -> DataFrame:
    """Offers rows accepted but never signed (presence only, not time order)."""
    return offers.where(_accepted_unsigned()).select(*TABLE_SCHEMAS["offers"].fieldNames())


def integrity_verdict(orphans: F.Column, violations: F.Column) -> F.Column:
    return F.when((orphans == 0) & (violations == 0), F.lit("PASS")).otherwise(F.lit("FAIL"))


def event_integrity(candidates: DataFrame, offers: DataFrame, offer_events: DataFrame) -> DataFrame:
    """One row: orphan events and accepted-unsigned offers counted, PASS only when both are 0."""
    counts = one_row(
        event_quality_counts(candidates, offer_events).select("orphan_events"),
        offers.agg(F.count_if(_accepted_unsigned()).alias("stage_order_violations")),
    )
    return counts.select(
        "orphan_events",
        "stage_order_violations",
        integrity_verdict(F.col("orphan_events"), F.col("stage_order_violations")).alias("status"),
    )


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared key, not-null and reference rule, one row per rule.

    Per table, one aggregate counts key duplicates and NULLs together; each
    reference rule is one anti-join against the referenced key column.
    """
    parts = []
    for table in TABLE_SCHEMAS:
        local = [c for c in DECLARED_CONSTRAINTS if c.table == table and c.references is None]
        aggs = []
        for c in local:
            col = F.col(c.column)
            if c.rule == "primary_key":
                aggs.append((F.count(col) - F.count_distinct(col)).alias(f"{c.rule}:{c.column}"))
            else:
                aggs.append(F.count_if(col.isNull()).alias(f"{c.rule}:{c.column}"))
        wide = tables[table].agg(*aggs)
        rows = [
            {
                "table_name": F.lit(c.table),
                "rule": F.lit(c.rule),
                "column_name": F.lit(c.column),
                "violations": F.col(f"`{c.rule}:{c.column}`").cast("bigint"),
            }
            for c in local
        ]
        parts.append(stack_rows(wide, rows))
    references = [c for c in DECLARED_CONSTRAINTS if c.references is not None]
    by_parent: dict[tuple[str, str], list] = {}
    for c in references:
        by_parent.setdefault(c.references, []).append(c)
    for (parent_table, parent_column), rules in by_parent.items():
        # All references to one parent key are stacked with a rule tag and
        # meet it in one anti-join.  Catalyst may push the join into each
        # branch; the parent-side exchanges are then identical and reused,
        # so the parent key column is shuffled once for all of them.
        children = reduce(
            DataFrame.unionByName,
            [
                tables[c.table].select(
                    F.lit(f"{c.table}.{c.column}").alias("rule_key"), F.col(c.column).alias("key")
                ).where(F.col("key").isNotNull())
                for c in rules
            ],
        )
        parent = tables[parent_table].select(F.col(parent_column).alias("key"))
        missing = children.join(parent, "key", "left_anti").agg(
            *[
                F.count_if(F.col("rule_key") == F.lit(f"{c.table}.{c.column}")).alias(
                    f"{c.table}.{c.column}"
                )
                for c in rules
            ]
        )
        rows = [
            {
                "table_name": F.lit(c.table),
                "rule": F.lit(c.rule),
                "column_name": F.lit(c.column),
                "violations": F.col(f"`{c.table}.{c.column}`").cast("bigint"),
            }
            for c in rules
        ]
        parts.append(stack_rows(missing, rows))
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("duplicate_key", "null_candidate_id", "null_offer_status", "unknown_candidate")


def annotate_offer_violations(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offers row with ``reasons``, the array of declared rules it breaks.

    Repeated offer ids are found by an aggregate joined back on the id, not a
    window, so a hot id is folded on every task.  They are written first, so
    that the join's skew handling can split it.
    """
    work_root(offers.sparkSession)
    repeated = (
        offers.groupBy("offer_id")
        .agg(F.count(F.lit(1)).alias("rows_with_id"))
        .where(F.col("rows_with_id") > 1)
        .select("offer_id", F.lit(True).alias("repeated_id"))
        .checkpoint()
    )
    known = candidates.select("candidate_id", F.lit(True).alias("known_candidate"))
    flagged = offers.join(repeated, "offer_id", "left").join(known, "candidate_id", "left")
    checks = [
        (F.col("repeated_id").isNotNull(), "duplicate_key"),
        (F.col("candidate_id").isNull(), "null_candidate_id"),
        (F.col("offer_status").isNull(), "null_offer_status"),
        (F.col("candidate_id").isNotNull() & F.col("known_candidate").isNull(), "unknown_candidate"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda r: r.isNotNull()
    )
    return flagged.select(*TABLE_SCHEMAS["offers"].fieldNames(), reasons.alias("reasons"))


def clean_offers(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("reasons") == 0).drop("reasons")


def quarantined_offers(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("reasons") > 0).select(
        "offer_id", "candidate_id", F.explode("reasons").alias("reason")
    )


def duplicate_event_ids(offer_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, separate arrivals, first and last arrival."""
    return (
        offer_events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingested_at").alias("arrivals"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def late_arriving_events(offer_events: DataFrame, lateness_hours: float = 24) -> DataFrame:
    """Events that arrived more than ``lateness_hours`` after they happened, with the delay."""
    delay = micros_between(F.col("timestamp"), F.col("ingested_at"))
    return offer_events.where(
        F.col("timestamp").isNotNull() & (delay > F.lit(float(lateness_hours) * 3_600_000_000))
    ).select(
        "event_id",
        "offer_id",
        "event_name",
        "timestamp",
        "ingested_at",
        hours_between(F.col("timestamp"), F.col("ingested_at")).alias("delay_hours"),
    )


def future_dated_events(offer_events: DataFrame, as_of=None) -> DataFrame:
    """Events dated after the clock, which would make the freshness check pass wrongly."""
    return offer_events.where(F.col("timestamp") > to_ntz(as_of))


def normalised_email() -> F.Column:
    """The e-mail without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))


def duplicate_candidate_emails(candidates: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by more than one candidates row, with their ids."""
    keyed = candidates.select(normalised_email().alias("email"), "candidate_id").where(
        F.col("email").isNotNull() & (F.col("email") != F.lit(""))
    )
    return (
        keyed.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.sort_array(F.collect_list("candidate_id")).alias("candidate_ids"),
        )
        .where(F.col("candidates") > 1)
    )


def copied_offers(offers: DataFrame) -> DataFrame:
    """Offers copied under different ids: same candidate, creation time and seal.

    Rows repeated under one offer id collapse first, so only distinct ids
    reach the grouping; two NULL seals count as equal.
    """
    distinct_ids = (
        offers.where(F.col("candidate_id").isNotNull() & F.col("created_timestamp").isNotNull())
        .select("candidate_id", "created_timestamp", "offer_hash", "offer_id")
        .distinct()
    )
    return (
        distinct_ids.groupBy("candidate_id", "created_timestamp", "offer_hash")
        .agg(
            F.sort_array(F.collect_list("offer_id")).alias("offer_ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )

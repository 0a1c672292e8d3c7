"""Streaming jobs over the event log: ingest, freshness, counts, orphans, latest event per offer.

Each ``start_*`` function starts a query and returns its handle; the
matching ``read_*`` function reads what the query has written so far as a
batch DataFrame.  ``trigger`` is passed to ``DataStreamWriter.trigger``, for
example ``{"availableNow": True}`` to process what has arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagewise.functions.calendar import micros_between
from stagewise.operators.events import stage_events
from stagewise.operators.quality import event_totals, freshness_from_totals
from stagewise.schemas import LIFECYCLE_EVENTS, OFFER_EVENTS_SCHEMA, OFFER_STAGES
from stagewise.session import work_root
from stagewise.streaming.compaction import compact, merged, prepare_versions

EVENT_COLUMNS = OFFER_EVENTS_SCHEMA.fieldNames()
_EVENTS_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in OFFER_EVENTS_SCHEMA.fields)
_LATEST_DDL = "offer_id string, last_event_time timestamp_ntz"
_STAGES_DDL = "offer_id string, first_candidate struct<arrived: timestamp_ntz, candidate_id: string>, " + ", ".join(
    f"{s.column} timestamp_ntz" for s in OFFER_STAGES
)
# Ingested events are stored by arrival month, then micro-batch.
_ARRIVAL_PARTITIONS = ("arrival_month", "batch_id")


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _replace_batch(df: DataFrame, path: str, batch_id: int, by_arrival: bool = False) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing an earlier attempt.

    ``by_arrival`` puts the arrival month first in the folder layout, so
    readers can prune by month.  A replayed batch rewrites exactly the
    partitions it wrote before, because its input and output are the same.
    """
    partitions = _ARRIVAL_PARTITIONS if by_arrival else ("batch_id",)
    if by_arrival:
        # One file per arrival month and batch; adaptive execution still
        # splits a month too large for one task.
        df = df.hint("rebalance", "arrival_month")
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _ensure_table(
    spark: SparkSession, path: str, schema_ddl: str, partitions: tuple[str, ...] = ("batch_id",)
) -> None:
    """Create an empty partitioned table at ``path`` unless one is already there."""
    extra = "".join(
        f", {p} {'date' if p == 'arrival_month' else 'long'}" for p in partitions
    )
    empty = spark.createDataFrame([], f"{schema_ddl}{extra}")
    empty.write.mode("append").partitionBy(*partitions).parquet(path)


def _read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """A batch-partitioned table, readable even before its first batch lands."""
    return spark.read.schema(f"{schema_ddl}, batch_id long").parquet(path)


def _read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Ingested events, partitioned by arrival month and micro-batch."""
    return spark.read.schema(f"{_EVENTS_DDL}, arrival_month date, batch_id long").parquet(path)


# Ingest -------------------------------------------------------------------------------


def start_event_ingest(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first arrival of every event; events without a time go to quarantine.

    The first arrival of an event id is its copy with the smallest
    ``ingested_at``.  It is streaming state, so a batch costs what its own
    rows cost and never reads what earlier batches stored.  Each batch writes
    the first arrivals of the ids it brought to ``out_dir/events``, or to
    ``out_dir/quarantine`` if they have no time, partitioned by arrival month
    and micro-batch.  An id that comes again is written again; compacting the
    table keeps its earliest copy.
    """
    spark = stream.sparkSession
    work_root(spark)
    events_path, quarantine_path = f"{out_dir}/events", f"{out_dir}/quarantine"
    _ensure_table(spark, events_path, _EVENTS_DDL, _ARRIVAL_PARTITIONS)
    _ensure_table(spark, quarantine_path, _EVENTS_DDL, _ARRIVAL_PARTITIONS)
    prepare_versions(spark, f"{out_dir}/first_arrivals")
    first = _earliest_copies(stream)

    def store(batch: DataFrame, batch_id: int) -> None:
        # Written twice below; kept so the stateful step runs once per batch.
        fresh = batch.withColumn(
            "arrival_month", F.trunc(F.to_date("ingested_at"), "month")
        ).persist()
        _replace_batch(fresh.where(F.col("timestamp").isNotNull()), events_path, batch_id, True)
        _replace_batch(fresh.where(F.col("timestamp").isNull()), quarantine_path, batch_id, True)
        fresh.unpersist()

    writer = first.writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, trigger)


def _earliest_copies(events: DataFrame) -> DataFrame:
    """One row per event id: its copy with the smallest ``ingested_at``."""
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct(*EVENT_COLUMNS), F.col("ingested_at")).alias("row"))
        .select("row.*")
    )


def _stored_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each batch stored, whether kept or quarantined."""
    events, quarantined = (_read_arrivals(spark, f"{out_dir}/{n}") for n in ("events", "quarantine"))
    return events.unionByName(quarantined).drop("arrival_month")


def compact_ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Store each event id's first arrival once, and return these rows."""
    return compact(_stored_arrivals(spark, out_dir), f"{out_dir}/first_arrivals", _earliest_copies)


def _first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each event id's earliest copy so far: the compacted rows and the batches since."""
    return merged(_stored_arrivals(spark, out_dir), f"{out_dir}/first_arrivals", _earliest_copies)


def read_ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event table: one row per event id whose first arrival has a time."""
    return _first_arrivals(spark, out_dir).where(F.col("timestamp").isNotNull())


def read_quarantined_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """First arrivals without an event time."""
    return _first_arrivals(spark, out_dir).where(F.col("timestamp").isNull())


# Freshness ----------------------------------------------------------------------------


def start_freshness_monitor(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    as_of=None,
    sla_hours: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the freshness verdict at ``out_path`` up to date after every micro-batch.

    The newest event time and the event count are streaming state; each
    batch replaces the one-row verdict.  With ``as_of=None`` the age is
    measured against the clock when the batch runs.
    """
    spark = stream.sparkSession
    totals = event_totals(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        freshness_from_totals(batch, as_of, sla_hours).write.mode("overwrite").parquet(out_path)

    nothing_yet = spark.createDataFrame([], "last_event_time timestamp_ntz, total_events bigint")
    verdict = freshness_from_totals(
        nothing_yet.agg(
            F.max("last_event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("total_events"),
        ),
        as_of,
        sla_hours,
    )
    verdict.write.mode("ignore").parquet(out_path)
    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, trigger)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_orphan_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The flagged events the orphan alert stream has committed."""
    return spark.read.schema(OFFER_EVENTS_SCHEMA).parquet(path)


# Daily counts and live funnel --------------------------------------------------------


def _publish_complete(out_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return publish


def start_daily_event_counts(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness_hours: float = 48,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct events per event day and name, leaving out rows that arrived too late.

    A row counts when its time is set and it arrived at most
    ``lateness_hours`` after it; a repeated delivery counts once.

    Every counted event id stays in the deduplication state, so the counts
    are exact whatever the delivery pattern.
    """
    spark = stream.sparkSession
    on_time = stream.where(
        F.col("timestamp").isNotNull()
        & (
            micros_between(F.col("timestamp"), F.col("ingested_at"))
            <= F.lit(float(lateness_hours) * 3_600_000_000)
        )
    )
    keys = ["day", "event_name", "event_id"]
    distinct = on_time.withColumn("day", F.to_date("timestamp")).select(*keys).dropDuplicates(keys)
    counts = distinct.groupBy("day", "event_name").agg(F.count(F.lit(1)).alias("events"))
    spark.createDataFrame([], "day date, event_name string, events bigint").write.mode(
        "ignore"
    ).parquet(out_path)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_complete(out_path))
    return _start(writer, checkpoint, trigger)


def start_event_funnel_counts(
    stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Distinct offers per lifecycle event name, kept up to date as events arrive."""
    spark = stream.sparkSession
    counts = (
        stream.where(F.col("event_name").isin(*LIFECYCLE_EVENTS) & F.col("offer_id").isNotNull())
        .select("event_name", "offer_id")
        .dropDuplicates(["event_name", "offer_id"])
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    spark.createDataFrame([], "event_name string, offers bigint").write.mode("ignore").parquet(
        out_path
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_complete(out_path))
    return _start(writer, checkpoint, trigger)


# Orphans ------------------------------------------------------------------------------


def start_orphan_event_alerts(
    stream: DataFrame,
    candidates: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write arriving events that name no known candidate to ``out_path`` as they arrive.

    The candidates table is joined as a static side on every micro-batch;
    the Parquet file sink commits each batch exactly once.
    """
    flagged = stream.join(candidates.select("candidate_id"), "candidate_id", "left_anti").select(
        *EVENT_COLUMNS
    )
    writer = flagged.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


# Latest event per offer ---------------------------------------------------------------


def start_last_event_upserts(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each offer's newest event time into the table at ``table_path``.

    The running maximum per offer is streaming state; every micro-batch
    writes the rows it changed as one batch partition.  A later time
    replaces an earlier one and never the other way round, so compacting the
    table keeps each offer's greatest stored time.
    """
    latest = (
        stream.where(F.col("offer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("offer_id")
        .agg(F.max("timestamp").alias("last_event_time"))
    )
    _ensure_table(stream.sparkSession, table_path, _LATEST_DDL)
    prepare_versions(stream.sparkSession, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, table_path, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def _latest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("offer_id").agg(F.max("last_event_time").alias("last_event_time"))


def compact_last_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Store one row per offer with its newest event time, and return these rows."""
    return compact(_read_batches(spark, table_path, _LATEST_DDL), table_path, _latest_times)


def read_last_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted table: the compacted rows and the batches since, one row per offer."""
    return merged(_read_batches(spark, table_path, _LATEST_DDL), table_path, _latest_times)


# Live offers --------------------------------------------------------------------------


def _earliest_stages(rows: DataFrame) -> DataFrame:
    """One row per offer: its first named candidate and the earliest time of each stage."""
    columns = ["first_candidate", *(s.column for s in OFFER_STAGES)]
    return rows.groupBy("offer_id").agg(*[F.min(c).alias(c) for c in columns])


def start_offer_table_upserts(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each offer's candidate and stage times up to date at ``table_path`` as events arrive.

    Every value is an earliest one, kept as streaming state, so the order in which
    events are read and their repeated deliveries make no difference.  Each
    micro-batch writes the offers it changed; compacting leaves one row per offer.
    """
    arrived = F.struct(F.col("ingested_at").alias("arrived"), "candidate_id")
    reached = stage_events(stream).select(
        "offer_id",
        F.when(F.col("candidate_id").isNotNull(), arrived).alias("first_candidate"),
        *[F.when(F.col("stage") == place, F.col("timestamp")).alias(s.column) for place, s in enumerate(OFFER_STAGES, 1)],
    )
    _ensure_table(stream.sparkSession, table_path, _STAGES_DDL)
    prepare_versions(stream.sparkSession, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, table_path, batch_id)

    writer = _earliest_stages(reached).writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def compact_offer_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Store one row per offer, and return these rows as they are stored."""
    return compact(_read_batches(spark, table_path, _STAGES_DDL), table_path, _earliest_stages)


def read_offer_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The live offers: candidate, furthest stage as the status, and the time of each stage."""
    rows = merged(_read_batches(spark, table_path, _STAGES_DDL), table_path, _earliest_stages)
    furthest = F.coalesce(*[F.when(F.col(s.column).isNotNull(), F.lit(s.label)) for s in reversed(OFFER_STAGES)])
    return rows.select(
        "offer_id",
        F.col("first_candidate.candidate_id").alias("candidate_id"),
        furthest.alias("offer_status"),
        *[s.column for s in OFFER_STAGES],
    )

"""Keep a stored offers table up to date from batches of new and changed offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.schemas import OFFER_STAGES, OFFERS_SCHEMA
from stagewise.session import work_root

#: The folder that an offer is stored in: the day on which it was created, as known when it first
#: came in.  It never changes, so an offer stays in its folder whatever a later batch corrects.
SHELF = "shelf"
_COLUMNS = OFFERS_SCHEMA.fieldNames()


def _write(rows: DataFrame, path: str, mode: str) -> None:
    (
        rows.hint("rebalance", SHELF)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SHELF)
        .parquet(path)
    )


def store_offers(offers: DataFrame, path: str) -> None:
    """Write a new offers table that batches can be merged into; ``path`` must not exist yet."""
    rows = offers.select(*_COLUMNS).dropDuplicates(["offer_id"])
    _write(rows.withColumn(SHELF, F.to_date("created_timestamp")), path, "errorifexists")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OFFERS_SCHEMA)
    return spark.read.schema(f"{ddl}, {SHELF} date").parquet(path)


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).select(*_COLUMNS)


def _furthest_stage(row: str) -> Column:
    return F.coalesce(
        *[F.when(F.col(f"{row}.{s.column}").isNotNull(), F.lit(s.label)) for s in reversed(OFFER_STAGES)]
    )


def merge_offer_batch(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the table at ``path`` and list the offers added or changed, with their stages.

    A row of the batch replaces the stored row of its offer.  Rows repeated under one
    id count once, rows without an id are left out, and rows equal to the stored ones
    change nothing, so a batch can be merged again.  Only the days whose offers change
    are written anew; all other files stay as they are.  One merge may run at a time.
    """
    work_root(spark)
    stored = _stored(spark, path)
    fresh = batch.where(F.col("offer_id").isNotNull()).dropDuplicates(["offer_id"])
    changed = (
        fresh.select("offer_id", F.struct(*_COLUMNS).alias("new"))
        .join(stored.select("offer_id", F.struct(*_COLUMNS).alias("old"), SHELF), "offer_id", "left")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .withColumn(SHELF, F.when(F.col("old").isNull(), F.to_date("new.created_timestamp")).otherwise(F.col(SHELF)))
        .checkpoint()
    )
    # One value per day with changes.
    shelves = [row[0] for row in changed.select(SHELF).distinct().collect()]
    if shelves:
        touched = F.col(SHELF).isin([day for day in shelves if day is not None])
        if None in shelves:
            touched = F.col(SHELF).isNull() | touched
        kept = stored.where(touched).join(changed.select("offer_id"), "offer_id", "left_anti")
        _write(kept.unionByName(changed.select("new.*", SHELF)), path, "overwrite")
    return changed.select(
        "offer_id",
        F.when(F.col("old").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        _furthest_stage("old").alias("stage_before"),
        _furthest_stage("new").alias("stage_after"),
    )

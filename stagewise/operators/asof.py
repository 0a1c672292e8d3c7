"""Join each row to the latest row of another table at or before its time, within a key.

Both tables are sorted together by key and time, so no row meets more than one
other and no pairs are formed.  The sorted rows are cut into slices that may
split one key, as in ``sequence``: a key that goes on from earlier slices takes
the last row seen there from a table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.session import work_root

_ORDER = ("_key", "_time", "_kind")


def _carried(local: DataFrame) -> DataFrame:
    """Per slice: its first key and the latest lookup row of that key in earlier slices."""
    edges = local.groupBy("_slice").agg(
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        F.max_by("latest", F.struct(*_ORDER)).alias("last_row"),
    )
    # One row per slice: these windows stay small.
    in_order = Window.orderBy("_slice")
    so_far = Window.partitionBy("last_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.withColumn("last_row", F.last("last_row", ignorenulls=True).over(so_far))
    return edges.select(
        "_slice",
        "first_key",
        F.when(
            F.lag("last_key").over(in_order) == F.col("first_key"), F.lag("last_row").over(in_order)
        ).alias("before"),
    )


def join_latest(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    time: str,
    lookup_time: str,
    slices: int | None = None,
) -> DataFrame:
    """``rows`` with a struct ``latest``: the lookup row of the same key that was newest at ``time``.

    ``lookup`` should hold one row per key and ``lookup_time``; a lookup row at
    exactly ``time`` counts.  ``latest`` is NULL where no lookup row is that
    old.  Rows without a key or time are left out.  ``slices`` is how many
    ranges the rows are cut into (the session's shuffle partition count by
    default).
    """
    spark = rows.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = lookup.select(
        F.col(key).alias("_key"),
        F.col(lookup_time).alias("_time"),
        F.lit(0).alias("_kind"),
        F.struct(*lookup.columns).alias("latest"),
    ).unionByName(
        rows.select(
            F.col(key).alias("_key"),
            F.col(time).alias("_time"),
            F.lit(1).alias("_kind"),
            F.struct(*rows.columns).alias("row"),
        ),
        allowMissingColumns=True,
    )
    sides = sides.where(F.col("_key").isNotNull() & F.col("_time").isNotNull())
    work_root(spark)
    # Written once, so a row keeps its slice however often the plan is evaluated.
    sliced = (
        sides.repartitionByRange(n, *_ORDER).withColumn("_slice", F.spark_partition_id()).checkpoint()
    )
    within = (
        Window.partitionBy("_slice", "_key")
        .orderBy("_time", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = sliced.repartitionByRange(n, "_slice").withColumn(
        "latest", F.last("latest", ignorenulls=True).over(within)
    )
    found = F.coalesce("latest", F.when(F.col("_key") == F.col("first_key"), F.col("before")))
    return (
        local.join(F.broadcast(_carried(local)), "_slice")
        .where("_kind = 1")
        .select("row.*", found.alias("latest"))
    )

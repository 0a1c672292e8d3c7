"""Number rows within a key in a given order and link each row to the one before it.

This is ``row_number`` and ``lag`` over a window partitioned by the key,
without the window's weakness: a window puts every row of one key in one
task, so a key holding a large share of the rows (a placeholder candidate,
an offer whose link a mail scanner opens thousands of times) stalls the job.

Here the rows are range-partitioned on the key and the sort columns
together, which splits even one key's rows over many slices.  Each slice
numbers and links the rows it holds.  A key whose rows continue from
earlier slices takes its running count and previous row from a table with
one row per slice, the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.session import work_root
from pyspark.sql.window import Window

_SLICE = "_slice"
_RUN = "_run_seq"
_LOCAL_PREVIOUS = "_local_previous"
_REPEAT = "_repeat"


def _carry_per_slice(local: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Per slice: its first key, how many rows of that key came before, and the last of them.

    One row per non-empty slice, so the table is as small as the slice count.
    """
    position = F.struct(F.col(key).alias("key"), F.col(_RUN).alias("run"))
    edges = local.groupBy(_SLICE).agg(
        F.min(key).alias("first_key"),
        F.max(position).alias("last_run"),
        F.max_by(F.struct(*carried), position).alias("last_row"),
    )
    # One row per slice: these windows stay small.
    in_slice_order = Window.orderBy(_SLICE)
    key_so_far = (
        Window.partitionBy("last_run.key")
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    edges = edges.withColumn("rows_so_far", F.sum("last_run.run").over(key_so_far))
    before = edges.select(
        _SLICE,
        "first_key",
        F.lag("last_run.key").over(in_slice_order).alias("before_key"),
        F.lag("rows_so_far").over(in_slice_order).alias("before_count"),
        F.lag("last_row").over(in_slice_order).alias("before_row"),
    )
    continues = F.col("before_key") == F.col("first_key")
    return before.select(
        _SLICE,
        "first_key",
        F.when(continues, F.col("before_count")).otherwise(F.lit(0)).alias("carry_count"),
        F.when(continues, F.col("before_row")).alias("carry_row"),
    )


def number_in_order(
    df: DataFrame,
    key: str,
    order: list[str],
    carried: list[str],
    seq_name: str = "seq",
    previous_name: str = "previous",
    slices: int | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """``df`` with the row's 1-based place within ``key`` and a struct of the previous row's ``carried`` columns.

    Rows are ordered by the ``order`` columns ascending, NULLs last.  Rows
    whose key is NULL are left out.  ``previous_name`` is NULL on a key's
    first row.  Rows equal in key and every ``order`` column are ordered
    arbitrarily among themselves; include enough columns to make the order
    total where it matters.  ``slices`` is how many ranges the rows are cut
    into (the session's shuffle partition count by default).

    With ``distinct_rows`` the rows equal in key and every ``order`` column
    count once and only the first of them is returned, without a shuffle of
    its own: such rows share a sort key, so they always land in one slice.
    ``carried`` and the other columns should then be among the ``order``
    columns, or equal across such rows.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(key).asc()] + [F.col(c).asc_nulls_last() for c in order]
    # Range bounds are sampled on the whole sort key, so one key's rows can
    # span slices; the slice number is fixed once the exchange has run and
    # follows the sort order.  A set count also keeps adaptive execution
    # from merging these partitions or reading them locally, which would
    # renumber them.
    sliced = (
        df.where(F.col(key).isNotNull())
        .repartitionByRange(n, *sort_key)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    # Rows and carry are both built from these slices.  Written once, a row
    # keeps its slice however often the plan is evaluated.
    work_root(spark)
    sliced = sliced.checkpoint()
    # Ranging again on the slice number keeps each slice in one task, so the
    # window below, clustered by (slice, key), needs no other shuffle.
    within = Window.partitionBy(_SLICE, key).orderBy(*sort_key[1:])
    numbered = [
        F.lag(F.struct(*carried)).over(within).alias(_LOCAL_PREVIOUS),
    ]
    if distinct_rows:
        # Equal rows share a rank, so counts skip repeats; a row equal to the
        # one before it is a repeat and is dropped below.
        numbered += [
            F.dense_rank().over(within).alias(_RUN),
            F.lag(F.struct(*order)).over(within).eqNullSafe(F.struct(*order)).alias(_REPEAT),
        ]
    else:
        numbered.append(F.row_number().over(within).alias(_RUN))
    local = sliced.repartitionByRange(n, _SLICE).select("*", *numbered)
    carry = _carry_per_slice(local, key, carried)
    joined = local.join(F.broadcast(carry), _SLICE, "left")
    continued = F.col(key) == F.col("first_key")
    opens_slice = continued & (F.col(_RUN) == F.lit(1))
    if distinct_rows:
        joined = joined.where(~F.col(_REPEAT))
    return joined.select(
        *df.columns,
        (F.col(_RUN) + F.when(continued, F.col("carry_count")).otherwise(F.lit(0))).alias(
            seq_name
        ),
        F.when(opens_slice, F.col("carry_row"))
        .otherwise(F.col(_LOCAL_PREVIOUS))
        .alias(previous_name),
    )

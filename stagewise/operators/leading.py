"""The first rows of a table, in some order, whose candidate is known, without joining the whole table.

Nearly every row has a known candidate, so the first rows of the answer lie
among the first rows of the table.  Both ways below take somewhat more of those
than asked for, look up their candidates, and take more only if too few are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.functions.calendar import to_ntz
from stagewise.session import work_root

#: Up to so many rows are picked by a top-k, which ends in one task, and broadcast.
SHORT_LIST = 50_000


def first_with_contacts(candidates: DataFrame, rows: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` of the rows that have a candidate, with its name and e-mail.

    Meant for short lists.  If the table starts with very many rows of unknown
    candidates, or the limit is large, all rows are joined instead.
    """
    if limit is None or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    contacts = candidates.select("candidate_id", "full_name", "email")
    work_root(rows.sparkSession)
    taken = 2 * limit + 10
    while taken <= SHORT_LIST:
        first = rows.orderBy(*order).limit(taken)
        known = contacts.join(F.broadcast(first), "candidate_id").checkpoint()
        if known.count() >= limit or first.count() < taken:
            return known.orderBy(*order).limit(limit)
        taken *= 8
    return rows.join(contacts, "candidate_id").orderBy(*order).limit(limit)


def newest_known(candidates: DataFrame, rows: DataFrame, time: str, limit: int) -> DataFrame:
    """The rows from the latest hour on from which at least ``limit`` rows have a candidate.

    All rows, if fewer have a time and a candidate.  Meant for limits too large
    for a top-k: the rows are counted by hour, and only those of the newest hours
    meet the candidates.
    """
    # "YYYY-MM-DD HH" text sorts in time order and never shifts with the session's time zone.
    hour = F.substring(F.col(time).cast("string"), 1, 13)
    so_far = Window.orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    work_root(rows.sparkSession)
    hours = (
        rows.where(F.col(time).isNotNull())
        .groupBy(hour.alias("hour"))
        .count()
        # One row per hour: the window is small.
        .select("hour", F.sum("count").over(so_far).alias("rows_from_here"))
        .checkpoint()
    )
    wanted = limit + limit // 8
    while True:
        start = hours.where(F.col("rows_from_here") >= wanted).agg(F.max("hour")).first()[0]
        if start is None:
            return rows
        newest = rows.where(F.col(time) >= to_ntz(f"{start}:00:00"))
        if newest.join(candidates.select("candidate_id"), "candidate_id", "left_semi").count() >= limit:
            return newest
        wanted = 4 * max(wanted, 1)

"""Helpers for small result rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into a single row.

    Each frame is usually a global aggregate over a different table.  The
    rows are stacked with ``unionByName`` and folded with ``max``, which
    ignores the NULLs the other frames leave, so no join is planned and the
    merge costs a handful of rows whatever the table sizes.
    """
    columns: list[str] = []
    for frame in frames:
        columns.extend(frame.columns)
    if len(set(columns)) != len(columns):
        raise ValueError(f"frames share column names: {columns}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in columns])


def stack_rows(frame: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Turn each row of ``frame`` into ``len(rows)`` rows, one per dict of named columns."""
    structs = [F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows]
    return frame.select(F.inline(F.array(*structs)))

"""Percentages and the two rounding rules the reports use.

Spark's ``round`` and ``bround`` first turn the double into its shortest
decimal text, so ``1/32*100`` (3.125 exactly) rounds up to 3.13.  The reports
round on the exact binary value instead, as Java's ``DecimalFormat`` behind
``format_number`` does: 3.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column) -> Column:
    """Nearest multiple of 0.01 judged on the exact double, exact halves to even."""
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def round_cents_scaled(x: Column) -> Column:
    """``x * 100`` rounded to the nearest integer, halves to even, divided by 100.

    This is the rule of vectorised column rounding: 1 of 4000 gives 0.02.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` in doubles, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """A conversion rate: ``pct`` rounded to cents, 0.0 when the denominator is 0."""
    return F.coalesce(round_cents(pct(numerator, denominator)), F.lit(0.0))

"""DuckDB SQL fragments mirroring the column expressions, for the oracle statements.

They follow the same arithmetic as the Spark expressions, step by step, so
the two engines give bit-identical doubles.
"""

from __future__ import annotations

MICROS_PER_HOUR = "3600000000.0::DOUBLE"


def cents(x: str) -> str:
    """Nearest 0.01 on the exact double, halves to even (C printf rounding)."""
    return f"printf('%.2f', {x})::DOUBLE"


def cents_scaled(x: str) -> str:
    """``x * 100`` rounded half to even, divided by 100."""
    return f"(round_even(({x}) * 100.0::DOUBLE, 0) / 100.0::DOUBLE)"


def pct(num: str, den: str) -> str:
    return f"(({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0) * 100.0::DOUBLE)"


def rate(num: str, den: str) -> str:
    return f"coalesce({cents(pct(num, den))}, 0.0::DOUBLE)"


def micros(start: str, end: str) -> str:
    return f"date_diff('microsecond', {start}, {end})"


def hours(start: str, end: str) -> str:
    return f"({micros(start, end)}::DOUBLE / {MICROS_PER_HOUR})"


def week(day: str) -> str:
    return f"strftime(CAST({day} AS DATE), '%Y-W%W')"


def ts(text: str) -> str:
    return f"TIMESTAMP '{text}'"


def seal(tag: str = "TAG_V1") -> str:
    """The seal of an offers row, as SQL over its columns."""
    return (
        "sha256(coalesce(candidate_id, 'None') || '|' || coalesce(offer_id, 'None') || '|' || "
        "coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None') || "
        f"'|{tag}')"
    )

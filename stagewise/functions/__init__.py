"""Column expressions shared by the jobs: rounding, calendar labels, seals and hash draws."""

from stagewise.functions.calendar import monday_week_label, hours_between, timestamp_text, to_ntz
from stagewise.functions.rounding import pct, rate_pct, round_cents, round_cents_scaled
from stagewise.functions.seal import DEFAULT_SEAL_TAG, seal_hash, seal_payload
from stagewise.functions.draw import hash_draw

__all__ = [
    "DEFAULT_SEAL_TAG",
    "hash_draw",
    "hours_between",
    "monday_week_label",
    "pct",
    "rate_pct",
    "round_cents",
    "round_cents_scaled",
    "seal_hash",
    "seal_payload",
    "timestamp_text",
    "to_ntz",
]

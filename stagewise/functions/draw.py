"""Repeatable pseudo-random draws from a hash, so retries and reruns agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(seed: int | str, key: Column, label: str) -> Column:
    """A non-negative integer below 2**32 drawn from ``md5("seed|key|label")``.

    It is the first eight hex digits of the digest read as a number, so the
    same seed, key and label always give the same draw.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), key, F.lit(label)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

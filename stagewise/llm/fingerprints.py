"""Fingerprint documents by consistent weighted sampling.

A document is a bag of words weighted by their counts.  A fingerprint has 64
places.  For each place every word draws from gamma and uniform numbers that
depend on the word and the place alone.  The word with the smallest draw stands
in the place, together with the step that its weight falls on.  Two documents
agree on a place with a probability equal to the generalised Jaccard similarity
of their weights: the shared part of the counts over the larger part.

All work is done by Spark expressions.  Several versions of one text are
fingerprinted together, so that a word they share draws only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 64
#: Places that are drawn for in one row.  More make code too long for the JVM to compile.
_BLOCK = 4
_WHITE = " \t\n\x0b\f\r"


def _word_counts(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """``keys``, the hash of each word of any of the texts, and ``weight_<n>``, the logarithm of its count in each."""
    versions = F.array(
        *[F.struct(F.lit(n).alias("version"), F.lower(F.coalesce(t, F.lit(""))).alias("text")) for n, t in enumerate(texts)]
    )
    words = F.split(F.btrim("text", F.lit(_WHITE)), r"[\x20\x09-\x0D]+")
    each = rows.select(*keys, F.inline(versions)).select(*keys, "version", F.explode(words).alias("word"))
    # A word that a version lacks has no logarithm there, and takes no part.
    weights = [F.log(F.count_if(F.col("version") == n)).alias(f"weight_{n}") for n in range(len(texts))]
    return each.select(*keys, "version", F.xxhash64("word").alias("word")).groupBy(*keys, "word").agg(*weights)


def sample_versions(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """``keys`` and an array of samples for each text column, named ``<text>_samples``.

    Rows that share all keys are taken as one text.  Words are counted where
    the rows are if these are partitioned by a key, and are shuffled otherwise.

    With r and c from gamma(2, 1) and b uniform, a weight w falls on step
    t = floor(ln(w) / r + b) and draws c / exp(r (t - b + 1)), of which the
    logarithm is the rank.  A gamma(2, 1) draw is the negative logarithm of
    the product of two uniform ones.  Rank and sample are kept in one number,
    so the smallest number has the sample.
    """
    blocks = F.explode(F.array(*[F.lit(k) for k in range(0, PLACES, _BLOCK)])).alias("block")
    drawn = _word_counts(rows, keys, texts).select("*", blocks)
    weights = [f"weight_{n}" for n in range(len(texts))]
    places = range(_BLOCK)

    def bits(name: str, first: int, count: int) -> Column:
        return F.shiftrightunsigned(name, first).bitwiseAND((1 << count) - 1) + 0.5

    drawn = drawn.select(
        *keys, "block", *weights,
        *[F.xxhash64("word", F.col("block") + k).alias(f"one_{k}") for k in places],
        *[F.xxhash64("word", F.col("block") + k + PLACES).alias(f"two_{k}") for k in places],
    )
    drawn = drawn.select(
        *keys, "block", *weights,
        *[F.col(f"one_{k}").bitwiseAND(0xFFFF).alias(f"mark_{k}") for k in places],
        *[(64 * math.log(2) - F.log(bits(f"one_{k}", 0, 32) * bits(f"one_{k}", 32, 32))).alias(f"r_{k}") for k in places],
        *[F.log(48 * math.log(2) - F.log(bits(f"two_{k}", 0, 24) * bits(f"two_{k}", 24, 24))).alias(f"c_{k}") for k in places],
        *[(bits(f"two_{k}", 48, 16) / 65536).alias(f"b_{k}") for k in places],
    )
    steps = {(n, k): F.floor(F.col(w) / F.col(f"r_{k}") + F.col(f"b_{k}")) for n, w in enumerate(weights) for k in places}
    drawn = drawn.select("*", *[step.alias(f"step_{n}_{k}") for (n, k), step in steps.items()])

    def ranked(n: int, k: int) -> Column:
        step = F.col(f"step_{n}_{k}")
        rank = F.col(f"c_{k}") - F.col(f"r_{k}") * (step - F.col(f"b_{k}") + 1)
        sample = (F.col(f"mark_{k}") + step * 40503).bitwiseAND(0xFFFF)
        return F.shiftleft((rank * float(1 << 36)).cast("long"), 16).bitwiseOR(sample)

    smallest = drawn.groupBy(*keys, "block").agg(*[F.min(ranked(n, k)).alias(f"{n}_{k}") for n, k in steps])

    def samples(n: int) -> Column:
        """The samples of one version with the numbers of their places above them."""
        placed = [
            F.col(f"{n}_{k}").bitwiseAND(0xFFFF).bitwiseOR(F.shiftleft(F.col("block") + k, 16)).cast("int") for k in places
        ]
        return F.sort_array(F.flatten(F.collect_list(F.array(*placed))))

    return smallest.groupBy(*keys).agg(*[samples(n).alias(f"{text}_samples") for n, text in enumerate(texts)])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``samples``, the fingerprint, of each row of ``docs``.

    Null texts count as empty, and a text without words is one empty word.
    Equal texts have equal fingerprints.  Repeated rows and rows without a
    ``doc_id`` are fingerprinted each, an empty table gives no rows, and other
    columns are ignored.
    """
    # A set number keeps partitions apart that are small to read but long to work on.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.repartition(partitions, "row")
    return sample_versions(rows, ["row", "doc_id"], ["text"]).select("doc_id", F.col("text_samples").alias("samples"))


def fingerprint_text(samples: Column) -> Column:
    """The samples as text: six hexadecimal digits for each place."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of places on which two fingerprints agree."""
    return F.array_size(F.array_intersect(one, other)) / PLACES

"""Rounding, calendar, seal and draw expressions."""

import datetime as dt

from pyspark.sql import functions as F

from stagewise.functions import (
    hash_draw,
    hours_between,
    monday_week_label,
    pct,
    rate_pct,
    round_cents,
    round_cents_scaled,
    seal_hash,
    timestamp_text,
)


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (3, 4000), (1, 8), (2, 3)], "a long, b long")
    got = df.select(
        round_cents(pct(F.col("a"), F.col("b"))).alias("exact"),
        round_cents_scaled(pct(F.col("a"), F.col("b"))).alias("scaled"),
    ).collect()
    assert [r.exact for r in got] == [3.12, 0.03, 0.07, 12.5, 66.67]
    assert [r.scaled for r in got] == [3.12, 0.02, 0.08, 12.5, 66.67]


def test_rounding_matches_python_round(spark):
    pairs = [(a, b) for b in range(1, 120) for a in range(0, b + 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", round_cents(pct(F.col("a"), F.col("b"))).alias("r")).collect()
    assert all(r.r == round(r.a / r.b * 100, 2) for r in got)


def test_rate_zero_denominator_is_zero(spark):
    row = spark.range(1).select(rate_pct(F.lit(0), F.lit(0)).alias("r")).first()
    assert row.r == 0.0


def test_monday_weeks_are_not_iso(spark):
    days = ["2023-01-01", "2024-01-01", "2024-12-30", "2026-01-04", "2026-01-05"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = [r[0] for r in df.select(monday_week_label(F.col("d"))).collect()]
    assert got == ["2023-W00", "2024-W01", "2024-W53", "2026-W00", "2026-W01"]


def test_monday_weeks_match_strftime(spark):
    start = dt.date(1999, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(0, 3000, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(monday_week_label(F.col("d"))).collect()]
    assert got == [d.strftime("%Y-W%W") for d in days]


def test_seal_vectors(spark):
    df = spark.createDataFrame(
        [("c1", "o1", dt.datetime(2026, 1, 1)), ("c1", "o1", None)],
        "c string, o string, t timestamp_ntz",
    )
    got = [r[0] for r in df.select(seal_hash(F.col("c"), F.col("o"), F.col("t"))).collect()]
    assert got == [
        "3f257c5721c09bcc79bcef9b218dc36c8aefe92a9d94967393e8d700f2c00a59",
        "8c53eee1e4b5ae2bdf8bbcf1d41cb97744e1eeaf44eef79807c59ccc3f2c62b3",
    ]


def test_times_do_not_shift_with_session_zone(spark):
    df = spark.createDataFrame(
        [("c1", "o1", dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 1, 0))],
        "c string, o string, t timestamp_ntz, early timestamp_ntz",
    )
    query = df.select(
        seal_hash(F.col("c"), F.col("o"), F.col("t")).alias("h"),
        hours_between(F.col("early"), F.col("t")).alias("hours"),
        timestamp_text(F.col("t")).alias("text"),
    )
    before = query.first()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = query.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert after.hours == 1.5
    assert after.text == "2026-03-08T02:30:00"


def test_timestamp_text_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0, 430125),), (dt.datetime(2026, 1, 1, 0, 0, 7),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(timestamp_text(F.col("t"))).collect()]
    assert got == ["2026-01-01T00:00:00.430125", "2026-01-01T00:00:07"]


def test_hash_draw_is_repeatable(spark):
    df = spark.createDataFrame([("o1",), ("o2",)], "k string")
    first = df.select(hash_draw(42, F.col("k"), "d").alias("d")).collect()
    again = df.select(hash_draw(42, F.col("k"), "d").alias("d")).collect()
    assert first == again
    assert all(0 <= r.d < 2**32 for r in first)

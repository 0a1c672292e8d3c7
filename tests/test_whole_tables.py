"""Tables in part files, drifting schemas, large numberings and the job log."""

import logging
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagewise.operators import reports
from stagewise.operators.sequence import number_in_order
from stagewise.plans import runs
from stagewise.sources.tables import read_table
from tests.conftest import bag, offer, table

STREAMS = (
    runs.stream_freshness,
    runs.stream_event_ingest,
    runs.stream_daily_event_counts,
    runs.stream_event_funnel_counts,
    runs.stream_orphan_events,
    runs.stream_last_event_per_offer,
    runs.stream_offer_table,
)


@pytest.fixture(scope="module")
def in_parts(data_root, tmp_path_factory):
    """A table folder whose event log is a folder of three part files."""
    source, folder = f"{data_root}/sf0.001", tmp_path_factory.mktemp("parts")
    shutil.copy(f"{source}/candidates.parquet", folder)
    events = pq.read_table(f"{source}/offer_events.parquet")
    os.mkdir(folder / "offer_events.parquet")
    step = -(-events.num_rows // 3)
    for part in range(3):
        pq.write_table(events.slice(part * step, step), folder / f"offer_events.parquet/part-{part}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_all_part_files(spark, data_root, in_parts, job):
    whole = bag(job(spark, f"{data_root}/sf0.001").collect())
    assert whole and bag(job(spark, in_parts).collect()) == whole


def test_a_missing_or_renamed_column_is_an_error(spark, data_root, tmp_path):
    offers = spark.read.parquet(f"{data_root}/sf0.001/offers.parquet")
    offers.withColumnRenamed("signed_timestamp", "signed").write.parquet(f"{tmp_path}/offers.parquet")
    with pytest.raises(ValueError, match="signed_timestamp"):
        read_table(spark, str(tmp_path), "offers")


def test_numbering_holds_for_many_rows_with_further_columns(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(
            (F.col("id") % 3).alias("key"), F.floor(F.col("id") / 3).alias("t"), F.hash("id").alias("other")
        )
        wrong = number_in_order(rows.repartition(7), "key", ["t"], ["t"]).where("seq <> t + 1")
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_headline_metrics_on_four_offers(spark):
    day = "2026-05-04 10:00:00"
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Created", None, day),
            offer("o2", "c2", "Sent", None, day, day),
            offer("o3", "c3", "Signed", "x", day, day, day, day),
            offer("o4", "c4", "Accepted", "x", day, day, day, day, day),
        ],
    )
    interviews = table(spark, "interviews", [("i1", "c4", day, "Completed"), ("i2", "c3", day, "Cancelled")])
    found = {r.metric: r.value for r in reports.metric_dictionary(offers, interviews).collect()}
    assert found == {
        "Total Offers": 4.0,
        "Send Rate %": 75.0,
        "View Rate %": 66.67,
        "Sign Rate %": 100.0,
        "Acceptance Rate %": 50.0,
        "Overall Offer->Acceptance %": 25.0,
        "Interview Scheduled Count": 2.0,
        "Interview Completion Rate": 50.0,
    }


def test_the_command_line_records_what_jobs_report(spark, data_root, caplog):
    from stagewise.__main__ import main

    for job, said in (("validation_summary", "validation summary"), ("scheduler_run", "booked")):
        caplog.clear()
        assert main([job, f"{data_root}/sf0.001", "--show", "0"]) == 0
        assert any(said in r.getMessage() and r.levelno == logging.INFO for r in caplog.records)

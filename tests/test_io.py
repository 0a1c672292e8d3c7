"""CSV exports that read back unchanged, and the catalog store."""

import datetime as dt

import pytest

from stagewise.plans import exports
from stagewise.schemas import OFFERS_SCHEMA
from stagewise.session import new_run_dir
from stagewise.sources.csv import read_csv, write_csv
from stagewise.sources.store import OfferStore, load_offer_store
from stagewise.sources.tables import OfferTables, read_table
from tests.conftest import bag, offer, table

T0 = "2026-01-01T00:00:00"


def test_csv_round_trip_keeps_every_string(spark):
    # made-up values for the test: quotes, commas, outer spaces, tabs, line breaks
    rows = [
        offer(" o1", 'c,"1"', "Accepted ", None, "2026-01-01T00:00:00.430125"),
        offer("o2\n", "漢字 é", "", "h", T0, T0),
        offer("o3", None, "\tSent", None, None),
        offer("o3", None, "\tSent", None, None),
    ]
    df = table(spark, "offers", rows)
    path = write_csv(df, new_run_dir(spark, "csv_test"))
    back = read_csv(spark, path, OFFERS_SCHEMA)
    assert back.schema == OFFERS_SCHEMA
    assert bag(back.collect()) == bag(df.collect())


def test_csv_quotes_by_the_rule_and_heads_every_part(spark):
    # made-up values for the test: outer spaces, commas, quotes, tabs, line breaks, empty text
    rows = [
        offer(" o1", 'c,"1"', "Accepted ", None, "2026-01-01T00:00:00.430125"),
        offer("o2\n", "漢字 é", "", "h", T0, T0),
        offer("o3", None, "\tSent", None, None),
    ]
    header = (
        "offer_id,candidate_id,offer_status,offer_hash,created_timestamp,sent_timestamp,"
        "viewed_timestamp,signed_timestamp,accepted_timestamp"
    )
    expected = [
        '" o1","c,""1""","Accepted ",,2026-01-01T00:00:00.430125,,,,',
        '"o2\n",漢字 é,"",h,2026-01-01T00:00:00,2026-01-01T00:00:00,,,',
        'o3,,"\tSent",,,,,,',
    ]
    one = write_csv(table(spark, "offers", rows), new_run_dir(spark, "csv_one"), single_file=True)
    files = [r.value for r in spark.read.text(one, wholetext=True).collect()]
    assert files == ["\n".join([header, *expected]) + "\n"]
    # One row per partition: every part file opens with the header.
    spread = table(spark, "offers", rows).repartition(3)
    many = write_csv(spread, new_run_dir(spark, "csv_many"))
    files = [r.value for r in spark.read.text(many, wholetext=True).collect()]
    assert len(files) > 1 and all(f.startswith(header + "\n") for f in files)
    assert sorted(f[len(header) + 1:] for f in files) == sorted(e + "\n" for e in expected)
    assert bag(read_csv(spark, many, OFFERS_SCHEMA).collect()) == bag(spread.collect())


def test_csv_of_no_rows_is_a_header(spark):
    path = write_csv(table(spark, "offers", []), new_run_dir(spark, "csv_empty"))
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == [",".join(OFFERS_SCHEMA.fieldNames())]
    assert read_csv(spark, path, OFFERS_SCHEMA).count() == 0


def test_csv_times_without_fraction_have_none(spark):
    df = table(spark, "offers", [offer("o1", "c1", "Sent", None, "2026-01-01T00:00:07")])
    path = write_csv(df, new_run_dir(spark, "csv_text"))
    header = (
        "offer_id,candidate_id,offer_status,offer_hash,created_timestamp,sent_timestamp,"
        "viewed_timestamp,signed_timestamp,accepted_timestamp"
    )
    lines = [r.value for r in spark.read.text(path).collect()]
    assert [line for line in lines if line != header] == ["o1,c1,Sent,,2026-01-01T00:00:07,,,,"]
    assert header in lines


def test_csv_rejects_malformed_time(spark):
    path = new_run_dir(spark, "csv_bad")
    spark.createDataFrame([("o1", "junk")], "offer_id string, created_timestamp string").write.option(
        "header", "true"
    ).csv(path)
    schema = "offer_id string, created_timestamp timestamp_ntz"
    fixed = spark.createDataFrame([], schema).schema
    with pytest.raises(Exception):
        read_csv(spark, path, fixed).collect()
    assert [tuple(r) for r in read_csv(spark, path, fixed, lenient=True).collect()] == [("o1", None)]


def test_store_replaces_never_appends(spark, data_root):
    tables = OfferTables(spark, f"{data_root}/sf0.001")
    store = OfferStore(spark, "store_test", location=new_run_dir(spark, "store_test"))
    first = {r.table_name: r.row_count for r in load_offer_store(store, tables).collect()}
    second = {r.table_name: r.row_count for r in load_offer_store(store, tables).collect()}
    assert first == second
    assert first["offers"] == tables.offers.count()
    assert bag(store.table("offers").collect()) == bag(tables.offers.collect())
    assert store.missing_tables() == []


def test_export_tables_skips_interviews(spark, data_root):
    tables = OfferTables(spark, f"{data_root}/sf0.001")
    out = new_run_dir(spark, "export_test")
    written = {r.table_name: r.rows_written for r in exports.export_tables_csv(tables, out).collect()}
    assert set(written) == {"candidates", "offers", "offer_events"}
    assert written["offer_events"] == tables.offer_events.count()
    again = {r.table_name: r.rows_written for r in exports.export_tables_csv(tables, out).collect()}
    assert again == written
    assert read_csv(spark, f"{out}/offers", OFFERS_SCHEMA).count() == written["offers"]


def test_scan_uses_fixed_schema(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "offers")
    assert df.schema == OFFERS_SCHEMA
    with pytest.raises(ValueError):
        read_table(spark, f"{data_root}/odd", "orders")


def test_dashboard_export_is_one_file_with_header(spark, data_root):
    tables = OfferTables(spark, f"{data_root}/sf0.001")
    path = exports.export_dashboard_summary(
        tables.candidates, tables.offers, tables.interviews, tables.offer_events,
        new_run_dir(spark, "dashboard_test"), dt.datetime(2026, 7, 10), 24,
    )
    lines = spark.read.text(path).collect()
    assert len(lines) == 2
    assert lines[0].value.split(",")[0] == "total_offers" and len(lines[0].value.split(",")) == 17


def test_bucketed_store_joins_without_shuffle(spark, data_root):
    from stagewise.operators.interviews import unscheduled_accepted
    from tests.test_plans import plan_text

    tables = OfferTables(spark, f"{data_root}/sf0.001")
    store = OfferStore(
        spark, "bucketed_test", location=new_run_dir(spark, "bucketed_test"), buckets=4
    )
    load_offer_store(store, tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pending = unscheduled_accepted(store.table("offers"), store.table("interviews"))
        text = plan_text(pending)
        rows = pending.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "Exchange hashpartitioning" not in text
    plain = unscheduled_accepted(tables.offers, tables.interviews).collect()
    assert bag(rows) == bag(plain)

"""Streaming jobs: arriving files, a stop and restart, and a replayed batch give the batch answer."""

import os

import pyarrow.parquet as pq
import pytest

from stagewise.operators import quality, quality_sql
from stagewise.plans import runs_sql
from stagewise.session import new_run_dir
from stagewise.sources.tables import OfferTables
from stagewise.streaming import jobs
from stagewise.streaming.source import event_stream
from tests.conftest import bag, duck

ONCE = {"availableNow": True}
CLOCK = "2026-07-10 00:00:00"


def _landing(data_root, tmp_path_factory, name):
    """An event log cut into four files, landed in file order by ``land(n)``."""
    source = f"{data_root}/{name}"
    log = pq.read_table(f"{source}/offer_events.parquet")
    folder = tmp_path_factory.mktemp(f"landing-{name}")
    step = -(-log.num_rows // 4)
    chunks = [log.slice(i, step) for i in range(0, log.num_rows, step)]

    def land(count):
        for i, chunk in enumerate(chunks[:count]):
            path = folder / f"events-{i:03d}.parquet"
            if not path.exists():
                pq.write_table(chunk, path)

    return source, str(folder), land, len(chunks)


@pytest.fixture(scope="module")
def landing(data_root, tmp_path_factory):
    """The odd log: repeated rows and keys, and files landing out of arrival order."""
    return _landing(data_root, tmp_path_factory, "odd")


def _run(start, *args):
    query = start(*args)
    query.awaitTermination()


def _stream(spark, folder):
    return event_stream(spark, folder, max_files_per_trigger=1)


def _drop_last_commit(checkpoint):
    """Forget that the last micro-batch committed, as if the job died just before the commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_ingest_resumes_and_replays_without_loss_or_repeats(spark, landing):
    source, folder, land, n = landing
    out = new_run_dir(spark, "ingest_test")
    ckpt = f"{out}/_checkpoint"
    land(2)
    _run(jobs.start_event_ingest, _stream(spark, folder), out, ckpt, ONCE)
    land(n)
    _run(jobs.start_event_ingest, _stream(spark, folder), out, ckpt, ONCE)
    _drop_last_commit(ckpt)
    _run(jobs.start_event_ingest, _stream(spark, folder), out, ckpt, ONCE)
    kept = jobs.read_ingested_events(spark, out).collect()
    expected = duck(source).sql(runs_sql.STREAM_EVENT_INGEST_SQL).fetchall()
    assert bag(kept) == bag(expected)
    quarantined = jobs.read_quarantined_events(spark, out).collect()
    assert all(r.timestamp is None for r in quarantined)
    assert len({r.event_id for r in kept} & {r.event_id for r in quarantined}) == 0


def test_freshness_monitor(spark, landing):
    source, folder, land, n = landing
    land(n)
    out = new_run_dir(spark, "freshness_test")
    _run(jobs.start_freshness_monitor, _stream(spark, folder), f"{out}/v", f"{out}/c", CLOCK, 24, ONCE)
    expected = quality.freshness(OfferTables(spark, source).offer_events, CLOCK, 24).collect()
    assert bag(jobs.read_parquet(spark, f"{out}/v").collect()) == bag(expected)


def test_running_counts_resume(spark, landing):
    source, folder, land, n = landing
    land(n)
    out = new_run_dir(spark, "counts_test")
    for _ in range(2):
        _run(jobs.start_daily_event_counts, _stream(spark, folder), f"{out}/d", f"{out}/dc", 48, ONCE)
        _run(jobs.start_event_funnel_counts, _stream(spark, folder), f"{out}/f", f"{out}/fc", ONCE)
    con = duck(source)
    assert bag(jobs.read_parquet(spark, f"{out}/d").collect()) == bag(
        con.sql(runs_sql.STREAM_DAILY_EVENT_COUNTS_SQL).fetchall()
    )
    assert bag(jobs.read_parquet(spark, f"{out}/f").collect()) == bag(
        con.sql(runs_sql.STREAM_EVENT_FUNNEL_COUNTS_SQL).fetchall()
    )


def test_orphan_alerts_and_upserts(spark, landing):
    source, folder, land, n = landing
    land(n)
    out = new_run_dir(spark, "alerts_test")
    candidates = OfferTables(spark, source).candidates
    _run(jobs.start_orphan_event_alerts, _stream(spark, folder), candidates, f"{out}/o", f"{out}/oc", ONCE)
    _run(jobs.start_last_event_upserts, _stream(spark, folder), f"{out}/l", f"{out}/lc", ONCE)
    _drop_last_commit(f"{out}/lc")
    _run(jobs.start_last_event_upserts, _stream(spark, folder), f"{out}/l", f"{out}/lc", ONCE)
    con = duck(source)
    assert bag(jobs.read_orphan_alerts(spark, f"{out}/o").collect()) == bag(
        con.sql(quality_sql.ORPHAN_EVENTS_SQL).fetchall()
    )
    assert bag(jobs.read_last_event_table(spark, f"{out}/l").collect()) == bag(
        con.sql(runs_sql.STREAM_LAST_EVENT_PER_OFFER_SQL).fetchall()
    )


def test_ingest_never_reads_what_earlier_batches_stored(spark, landing):
    source, folder, land, n = landing
    land(n)
    out = new_run_dir(spark, "ingest_alone")
    start = jobs.start_event_ingest
    _run(start, _stream(spark, folder).where("event_id < 'n'"), out, f"{out}/_c", ONCE)
    moved = new_run_dir(spark, "ingest_elsewhere")
    os.makedirs(moved)
    os.rename(f"{out}/_c", f"{moved}/_c")
    with open(f"{folder}/again.parquet", "wb") as again, open(f"{folder}/events-000.parquet", "rb") as first:
        again.write(first.read())
    _run(start, _stream(spark, folder).where("event_id < 'n'"), moved, f"{moved}/_c", ONCE)
    os.remove(f"{folder}/again.parquet")
    everything = {r.event_id: r for r in jobs.read_ingested_events(spark, out).collect()}
    repeated = jobs.read_ingested_events(spark, moved).collect()
    assert repeated
    assert all(everything[r.event_id] == r for r in repeated)


def test_compacted_tables_have_one_row_per_key_after_a_restart(spark, landing):
    source, folder, land, n = landing
    out = new_run_dir(spark, "compaction_test")
    con = duck(source)

    def run():
        _run(jobs.start_event_ingest, _stream(spark, folder), out, f"{out}/_ic", ONCE)
        _run(jobs.start_last_event_upserts, _stream(spark, folder), f"{out}/l", f"{out}/_lc", ONCE)

    land(n)
    run()
    reader = jobs.compact_last_event_table(spark, f"{out}/l")
    before = reader.count()
    late = "2030-01-01 00:00:00"
    again = duck(source).sql(
        f"SELECT event_id, candidate_id, offer_id, event_name, TIMESTAMP '{late}' AS timestamp, "
        f"TIMESTAMP '{late}' AS ingested_at FROM offer_events WHERE offer_id IS NOT NULL LIMIT 50"
    )
    pq.write_table(again.to_arrow_table(), f"{folder}/late.parquet")
    _drop_last_commit(f"{out}/_lc")
    run()
    os.remove(f"{folder}/late.parquet")
    times = jobs.compact_last_event_table(spark, f"{out}/l")
    assert times.count() == times.select("offer_id").distinct().count() >= before == reader.count()
    assert times.where(f"last_event_time >= '{late}'").count() >= 1
    assert bag(times.collect()) == bag(jobs.read_last_event_table(spark, f"{out}/l").collect())
    arrivals = jobs.compact_ingested_events(spark, out)
    assert arrivals.count() == arrivals.select("event_id").distinct().count()
    assert bag(arrivals.where("timestamp is not null").collect()) == bag(
        con.sql(runs_sql.STREAM_EVENT_INGEST_SQL).fetchall()
    )

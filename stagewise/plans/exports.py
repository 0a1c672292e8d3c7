"""CSV exports of the tables and reports.

Each export replaces what an earlier run wrote at the same place and
returns where it wrote.  Rows are counted while they are written, with an
``Observation``, so no export scans its input twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stagewise.operators.offers_view import (
    REPORT_COLUMNS,
    newest_offers_with_contacts,
    offers_with_contacts,
)
from stagewise.operators.funnel import RATE_DEFINITIONS
from stagewise.operators.interviews import KPI_COLUMNS
from stagewise.operators.reports import dashboard_summary
from stagewise.schemas import TABLE_SCHEMAS
from stagewise.sources.csv import write_csv, write_csv_rows

EXPORTED_TABLES = ("candidates", "offers", "offer_events")
ACCEPTANCE_REPORT_LIMIT = 100_000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name.endswith("_timestamp") else T.StringType())
        for name in REPORT_COLUMNS
    ]
)


DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("total_offers", "sent", "viewed", "signed", "accepted")
    ]
    + [T.StructField(name, T.DoubleType()) for name, _, _ in RATE_DEFINITIONS]
    + [T.StructField(name, T.LongType()) for name, _ in KPI_COLUMNS]
    + [
        T.StructField("data_quality_status", T.StringType()),
        T.StructField("freshness_status", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
    ]
)


def export_tables_csv(tables, out_dir: str, names: tuple[str, ...] = EXPORTED_TABLES) -> DataFrame:
    """Write candidates, offers and offer_events (not interviews) as CSV with a header.

    Each table goes to ``out_dir/<name>``.  The writes are independent jobs
    and are submitted together.  Returns one row per table with the data
    lines written.
    """
    unknown = set(names) - set(EXPORTED_TABLES)
    if unknown:
        raise ValueError(f"not exported: {sorted(unknown)}")

    def source(name: str) -> DataFrame:
        return tables[name] if isinstance(tables, dict) else tables.table(name)

    def export(name: str) -> tuple[str, int]:
        frame = source(name).select(*TABLE_SCHEMAS[name].fieldNames())
        return name, write_csv_rows(frame, f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        written = list(pool.map(export, names))
    spark = source(names[0]).sparkSession
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def export_acceptance_report(
    candidates: DataFrame, offers: DataFrame, path: str, limit: int | None = ACCEPTANCE_REPORT_LIMIT
) -> str:
    """Write the ``limit`` newest offers with their candidate's name and e-mail as CSV.

    With ``limit=None`` every offer whose candidate exists is written, split
    over as many files as the data needs.
    """
    if limit is None:
        report = offers_with_contacts(candidates, offers).select(*REPORT_COLUMNS)
    else:
        report = newest_offers_with_contacts(candidates, offers, limit)
    write_csv(report, path)
    return path


def export_dashboard_summary(
    candidates: DataFrame,
    offers: DataFrame,
    interviews: DataFrame,
    offer_events: DataFrame,
    path: str,
    as_of=None,
    sla_hours: int | None = None,
) -> str:
    """Write the 17-column headline row as a single CSV file with a header."""
    row = dashboard_summary(candidates, offers, interviews, offer_events, as_of, sla_hours)
    write_csv(row, path, single_file=True)
    return path

"""Write repaired and cleaned copies of the offer tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stagewise.operators.repair import (
    STANDARD_VALUES,
    repaired_offers,
    standard_value,
    without_repeats,
)
from stagewise.schemas import TABLE_NAMES
from stagewise.sources.tables import OfferTables, table_path

CLEANING_DDL = (
    "table_name string, rows_read bigint, rows_written bigint, "
    "values_corrected bigint, values_unknown bigint"
)


def repair_offers(tables: OfferTables, out_dir: str) -> str:
    """Write the repaired offers table under ``out_dir`` and return its path."""
    path = table_path(out_dir, "offers")
    repaired_offers(tables.offers, tables.offer_events).write.mode("overwrite").parquet(path)
    return path


def clean_offer_store(tables: OfferTables, out_dir: str) -> DataFrame:
    """Write all four tables without repeated rows and with standard status and event names.

    The copies go to ``out_dir`` in the layout that ``OfferTables`` reads, so
    every job runs on them too.  Returns one row per table: rows read and
    written, values that were respelt, and values that fit no standard one,
    which stay as stored.  The last three are counted while writing.
    """

    def clean(name: str) -> tuple:
        stored = tables.table(name)
        column, _ = STANDARD_VALUES[name]
        rows = without_repeats(name, stored).withColumn("_standard", standard_value(name))
        seen = Observation()
        rows = rows.observe(
            seen,
            F.count(F.lit(1)).alias("written"),
            F.count_if(F.col("_standard") != F.col(column)).alias("corrected"),
            F.count_if(F.col("_standard").isNull()).alias("unknown"),
        )
        cleaned = rows.withColumn(column, F.coalesce("_standard", column)).select(*stored.columns)
        cleaned.write.mode("overwrite").parquet(table_path(out_dir, name))
        counts = seen.get
        return name, stored.count(), counts["written"], counts["corrected"], counts["unknown"]

    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        done = list(pool.map(clean, TABLE_NAMES))
    return tables.spark.createDataFrame(done, CLEANING_DDL)

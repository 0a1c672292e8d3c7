"""The offer store: the four tables as Parquet tables in a Spark catalog database.

Loading drops and recreates the tables under their fixed schemas and then
replaces their contents; it never appends, so a rerun leaves the same rows.
Parquet tables have no transactions: a load is not atomic across tables,
and appends assume a single writer at a time.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.schemas import TABLE_NAMES, TABLE_SCHEMAS

log = logging.getLogger(__name__)


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)


class OfferStore:
    """The offer tables of one catalog database.

    ``location`` places the database's files, for example in a shared
    folder; without it the session's warehouse folder is used.

    ``buckets`` stores every table bucketed by ``candidate_id`` into that
    many buckets, so the joins on ``candidate_id`` between stored tables
    (offers to candidates, events to candidates, offers to interviews) read
    co-located buckets and skip the shuffle.  Leave it unset when one
    candidate may hold a large share of the rows: a bucket is read by one
    task and cannot be split the way a skewed shuffle partition can.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.database = database
        self.location = location
        self.buckets = buckets

    def qualified(self, name: str) -> str:
        if name not in TABLE_SCHEMAS:
            raise ValueError(f"unknown table {name!r}")
        return f"`{self.database}`.`{name}`"

    def create_tables(self) -> None:
        """Drop and recreate the four tables, empty, under their fixed schemas."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for name in TABLE_NAMES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            clustering = (
                f" CLUSTERED BY (candidate_id) INTO {int(self.buckets)} BUCKETS"
                if self.buckets
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({_ddl(name)}) USING parquet{clustering}"
            )

    def missing_tables(self) -> list[str]:
        return [
            name
            for name in TABLE_NAMES
            if not self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")
        ]

    def check_tables(self) -> None:
        """Raise if any of the four tables is missing."""
        missing = self.missing_tables()
        if missing:
            raise RuntimeError(f"offer store {self.database} lacks tables: {', '.join(missing)}")

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's whole contents with ``df``, stored exactly as it comes."""
        self._conform(name, df).write.insertInto(self.qualified(name), overwrite=True)

    def append(self, name: str, df: DataFrame) -> None:
        self._conform(name, df).write.insertInto(self.qualified(name), overwrite=False)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_counts(self) -> DataFrame:
        """One row per table: its name and the rows now stored."""
        counts = [
            self.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in TABLE_NAMES
        ]
        return reduce(DataFrame.unionByName, counts)


def overwrite_tables(store: OfferStore, tables) -> DataFrame:
    """Replace the contents of the store's four existing tables from ``tables``.

    ``tables`` maps each table name to a DataFrame (an ``OfferTables`` works
    too).  Rows stored before are replaced, never added to; nothing is
    cleaned on the way.  Returns the stored row counts.
    """
    store.check_tables()

    def replace(name: str) -> None:
        source = tables[name] if isinstance(tables, dict) else tables.table(name)
        store.replace(name, source)
        log.info("replaced %s", store.qualified(name))

    # The four writes are independent Spark jobs; submitting them together
    # lets the scheduler fill the cluster with all of them at once.
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        for done in [pool.submit(replace, name) for name in TABLE_NAMES]:
            done.result()
    return store.row_counts()


def load_offer_store(store: OfferStore, tables) -> DataFrame:
    """Recreate the store's four tables, fill them from ``tables`` and check them.

    Returns the stored row counts.
    """
    store.create_tables()
    return overwrite_tables(store, tables)

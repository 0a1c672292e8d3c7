"""Scan the offer tables under their fixed schemas.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  Its stored columns and types are compared with the fixed schema, so
a table that drifts fails the scan instead of reading as NULLs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stagewise.schemas import TABLE_NAMES, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every stored row of one offer table, exactly as stored."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}")
    path, expected = table_path(data_dir, name), TABLE_SCHEMAS[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    drifted = [f.name for f in expected if stored.get(f.name) != f.dataType]
    if drifted:
        raise ValueError(f"{path} lacks columns or has other types in: {', '.join(drifted)}")
    return spark.read.schema(expected).parquet(path)


class OfferTables:
    """The four offer tables of one data folder, each scanned on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def candidates(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "candidates")

    @cached_property
    def offers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "offers")

    @cached_property
    def interviews(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "interviews")

    @cached_property
    def offer_events(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "offer_events")

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise ValueError(f"unknown table {name!r}")
        return getattr(self, name)

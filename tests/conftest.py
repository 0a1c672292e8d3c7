"""Shared fixtures: a local Spark session, the test table folders and small table builders."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from stagewise.schemas import TABLE_SCHEMAS
from stagewise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="stagewise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (
        session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    ):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[tuple]):
    """A DataFrame of one offer table from tuples in schema order; times may be ISO text."""
    schema = TABLE_SCHEMAS[name]
    converted = []
    for row in rows:
        values = []
        for field, value in zip(schema.fields, row):
            if isinstance(value, str) and field.dataType.typeName() == "timestamp_ntz":
                value = ts(value)
            values.append(value)
        converted.append(tuple(values))
    return spark.createDataFrame(converted, schema)


def offer(offer_id, candidate_id, status, seal=None, created=None, sent=None, viewed=None,
          signed=None, accepted=None):
    return (offer_id, candidate_id, status, seal, created, sent, viewed, signed, accepted)


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of plain tuples, so order never matters."""
    return Counter(norm(tuple(r)) for r in rows)


def duck(folder: str):
    """A DuckDB connection with the four tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con

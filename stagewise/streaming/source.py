"""The event log as a streaming source under its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.schemas import OFFER_EVENTS_SCHEMA


def event_stream(
    spark: SparkSession,
    directory: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of offer events arriving in ``directory``, read as a stream.

    ``file_pattern`` keeps only matching file names, for a folder shared with
    other tables; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(OFFER_EVENTS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)

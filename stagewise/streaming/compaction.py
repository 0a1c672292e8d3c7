"""Keep a streamed table as one row per key while its stream and its readers go on.

A stream stores what each micro-batch changed.  Compaction merges these changes
into the table's newest version and writes the result as the next version, in a
folder of its own; only then does it publish the version, with the last batch
that is in it.  Readers take the newest published version and merge the few
batches after it, so they never meet a half-written one, and a version that
somebody still reads is left alone.  Versions and batches that no reader needs
any more may be deleted by the store's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "version int, last_batch long"


def prepare_versions(spark: SparkSession, path: str) -> None:
    """Make the list of versions of the table at ``path``, empty unless there is one."""
    spark.createDataFrame([], _PUBLISHED).write.mode("append").parquet(f"{path}_versions/published")


def _newest(spark: SparkSession, path: str) -> tuple[int, int]:
    """The newest published version and the last batch in it; 0 and -1 before the first."""
    published = spark.read.schema(_PUBLISHED).parquet(f"{path}_versions/published")
    newest = published.agg(F.max(F.struct("version", "last_batch")).alias("newest")).first().newest
    return (newest.version, newest.last_batch) if newest else (0, -1)


def _version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}_versions/{version}")


def merged(batches: DataFrame, path: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table as of the last batch: the newest version and the batches after it, one row per key."""
    spark = batches.sparkSession
    version, last_batch = _newest(spark, path)
    later = batches.where(F.col("batch_id") > last_batch).drop("batch_id")
    if not version:
        return resolve(later)
    stored = _version(spark, path, version)
    return stored if later.isEmpty() else resolve(stored.unionByName(later))


def compact(batches: DataFrame, path: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write and publish the next version of the table at ``path``, if there is anything new; return the newest."""
    spark = batches.sparkSession
    version, last_batch = _newest(spark, path)
    newest = batches.agg(F.max("batch_id")).first()[0]
    if version and (newest is None or newest <= last_batch):
        return _version(spark, path, version)
    newest = last_batch if newest is None else newest
    rows = merged(batches.where(F.col("batch_id") <= newest), path, resolve)
    # An attempt that broke off before publishing is replaced.
    rows.write.mode("overwrite").parquet(f"{path}_versions/{version + 1}")
    published = spark.createDataFrame([(version + 1, newest)], _PUBLISHED)
    published.coalesce(1).write.mode("append").parquet(f"{path}_versions/published")
    return _version(spark, path, version + 1)

"""Clean a corpus of documents and pack it for training.

Each stage takes what the one before it kept.  ``run`` applies them in order,
writing each stage's documents as Parquet before the next one reads them.

Documents are told apart by their ``doc_id``.  If some lack one or share one,
rows are numbered instead, so each is judged by its own text all the same.
Null and empty texts are kept up to the end, where they are an end token each,
and a table without documents gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.credentials import mask_credentials
from stagewise.llm.decontamination import find_benchmark_passages
from stagewise.llm.jaccard_join import link_similar_documents
from stagewise.llm.packing import pack_documents
from stagewise.llm.queries import is_contaminated
from stagewise.llm.toxicity import score_toxicity
from stagewise.session import new_run_dir, work_root


_ROW = "_row"


def _identified(docs: DataFrame) -> DataFrame:
    """The documents with an id of its own for each row."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn(_ROW, F.col("doc_id"))
    work_root(docs.sparkSession)
    return docs.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint()


def _by_row(table: DataFrame) -> DataFrame:
    """The same rows under their own ids."""
    return table.drop("doc_id").withColumnRenamed(_ROW, "doc_id")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose own ids are listed."""
    return rows.join(rejected.select(F.col("doc_id").alias(_ROW)), _ROW, "left_anti").drop(_ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    rows = _identified(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").join(rows.select("doc_id", _ROW), "doc_id")
    return _without(rows, score_toxicity(_by_row(rows), _by_row(labels)).where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    rows = _identified(docs)
    return _without(rows, link_similar_documents(_by_row(rows)).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _identified(docs)
    return _without(rows, find_benchmark_passages(_by_row(rows), benchmark).where(is_contaminated()))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials in the texts."""
    masked = mask_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The operators applied to a folder of tables, with the columns that digests are compared by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import credentials
from stagewise.llm.decontamination import find_benchmark_passages
from stagewise.llm.jaccard_join import link_similar_documents
from stagewise.llm.licenses import find_licenses, license_score
from stagewise.llm.packing import pack_documents
from stagewise.llm.quality import grade_documents
from stagewise.llm.suffix_tree import score_texts
from stagewise.llm.token_files import read_token_files, write_token_files
from stagewise.llm.toxicity import score_toxicity
from stagewise.llm.warc import read_archives, write_archives
from stagewise.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Splits documents into folds by the CRC-32 of their ids as text; rows without an id are in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4,096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_similar_documents(_table(spark, folder, "documents"), size=4, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    pages = _table(spark, folder, "pages")
    index = write_archives(pages, new_run_dir(spark, "warc"), date="2026-01-01T00:00:00Z")
    kind = pages.schema["page_id"].dataType
    return read_archives(index).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is, learnt from six sevenths of the documents."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = score_texts(_table(spark, folder, "documents").withColumn("training", ~held_out))
    return scored.withColumn("held_out", ~F.col("training")).drop("training")


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and how many of them look live."""
    found = credentials.find_credentials(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
        credentials.span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of benchmark items; contaminated from a twentieth of their words."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and describe what is read back."""
    segments = write_token_files(_table(spark, folder, "documents"), new_run_dir(spark, "tokens"))
    return read_token_files(segments)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each document to be toxic, learnt from four fifths of the labels."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade documents from 0 (poor) over 1 (sound but toxic) to 2 (sound), and select sound ones."""
    grade = F.col("quality") * (2 - F.col("toxic"))
    ratings = _table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(_table(spark, folder, "documents"), ratings, wanted=1)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, with the plain phrases among them counted apart."""
    found = find_licenses(_table(spark, folder, "documents"))
    phrases = F.filter("detections", lambda x: x["is_phrase"])
    either = F.filter("detections", lambda x: x["is_phrase"] | x["kept"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    starts = F.transform(phrases, lambda x: x["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(either).alias("labels"),
        license_score(F.col("detections")).alias("score"),
    )

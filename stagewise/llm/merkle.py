"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Each document is a leaf.  The leaves of a source, in order of ``doc_id``, are
hashed in runs of 16 until one node is left, and the sources' nodes likewise.

No leaf is sorted for this.  The ids of each source are a bitmap, kept as words
of 64 ids and put together from the parts that the tasks saw.  Counting the
bits before a word, first within blocks of words and then over the blocks,
gives a directory from which each id reads its place.  Places are keys: the 16
nodes whose places differ in the last digit only meet in one group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.operators.sequence import number_in_order
from stagewise.session import work_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 16
#: Words of 64 ids in a block of the directory.
BLOCK_WORDS = 1024


@dataclass
class Manifest:
    """``leaves``: source_key, doc_id, place, leaf.  ``runs``: source_key, run and ``levels``, the nodes
    beside each leaf of the run and beside its parents.  ``sources``: source_key, subroot, source_place,
    ``source_levels`` and the root of all."""

    leaves: DataFrame
    runs: DataFrame
    sources: DataFrame


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field as ``bytes:value``, or ``-`` if null."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _source_key() -> Column:
    """The source as text that orders like it, with the null source first."""
    return F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))


def _joined_digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def ranked(ids: DataFrame) -> DataFrame:
    """``source_key, doc_id`` with the id's ``place`` among the source's ids and their number, ``size``.

    Only bitmap words are shuffled and counted up.  A source with most of the
    ids has its words spread by block; what one task adds up for it is one row
    per block of 65,536 ids.
    """
    word, bit = F.shiftright("doc_id", 6), F.col("doc_id").bitwiseAND(63).cast("int")
    words = ids.groupBy("source_key", word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    before = Window.partitionBy("source_key", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumns(
        {"block": F.floor(F.col("word") / BLOCK_WORDS), "n": F.bit_count("bits").cast("long")}
    )
    words = words.withColumn("in_block", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    across = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = words.groupBy("source_key", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select(
        "source_key",
        "block",
        F.coalesce(F.sum("n").over(across), F.lit(0)).alias("before_block"),
        F.sum("n").over(Window.partitionBy("source_key")).alias("size"),
    )
    directory = words.join(blocks, ["source_key", "block"]).drop("n", "block").checkpoint()
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    place = F.col("before_block") + F.col("in_block") + F.bit_count(F.col("bits").bitwiseAND(lower))
    return (
        ids.withColumn("word", word)
        .join(directory, ["source_key", "word"])
        .select(*ids.columns, place.alias("place"), "size")
    )


def _reduce_levels(nodes: DataFrame, key: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``key, place, size, digest`` in runs until each key has one node left.

    Returns each level's runs and the last nodes.  A level has a sixteenth of
    the rows of the one before, and a group never more than 16.
    """
    levels, done = [], []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        members = F.sort_array(F.collect_list(F.struct("place", "digest")))
        runs = (
            nodes.where("size > 1")
            .groupBy(key, F.floor(F.col("place") / FAN).alias("run"), "size")
            .agg(members.alias("members"))
            .select(key, "run", "size", F.col("members.digest").alias("nodes"))
            .checkpoint()
        )
        done.append(nodes.where("size = 1").select(key, "digest"))
        levels.append(runs)
        nodes = runs.select(
            key,
            F.col("run").alias("place"),
            F.ceil(F.col("size") / FAN).alias("size"),
            _joined_digest(F.col("nodes")).alias("digest"),
        )
        most = -(-most // FAN)
    return levels, reduce(DataFrame.union, [*done, nodes.where("size = 1").select(key, "digest")])


def _paths(levels: list[DataFrame], key: str) -> DataFrame | None:
    """``key, run, levels`` for the lowest runs: their own nodes, their parents', and so on."""
    above = None
    for runs in reversed(levels):
        own = F.array("nodes")
        if above is None:
            above = runs.select(key, "run", own.alias("levels"))
            continue
        parents = above.select(key, F.col("run").alias("parent"), F.col("levels").alias("upper"))
        above = (
            runs.withColumn("parent", F.floor(F.col("run") / FAN))
            .join(parents, [key, "parent"], "left")
            .select(key, "run", F.concat(own, F.coalesce("upper", F.array().cast("array<array<string>>"))).alias("levels"))
        )
    return above


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of ``docs``, which needs ``doc_id``, ``source`` and the hashed ``fields``.

    Rows of one source that share an id are one leaf, that of the smallest
    digest; the others will not verify.  Rows without an id are not listed.  An
    empty table has an empty manifest.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    leaves = (
        docs.where("doc_id is not null")
        .select(_source_key().alias("source_key"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(fields).alias("leaf"))
        .groupBy("source_key", "doc_id")
        .agg(F.min("leaf").alias("leaf"))
        .checkpoint()
    )
    leaves = ranked(leaves).checkpoint()
    levels, subroots = _reduce_levels(leaves.withColumnRenamed("leaf", "digest"), "source_key")
    runs = _paths(levels, "source_key")
    if runs is None:
        runs = spark.createDataFrame([], "source_key string, run bigint, levels array<array<string>>")
    everything = subroots.select(F.lit("").alias("all"), "source_key", F.col("digest").alias("subroot"))
    places = number_in_order(everything, "all", ["source_key"], ["source_key"], "number").select(
        "all", "source_key", "subroot", (F.col("number") - 1).cast("long").alias("source_place")
    )
    places = places.checkpoint()
    top = places.select("all", F.col("source_place").alias("place"), F.lit(places.count()).cast("long").alias("size"), F.col("subroot").alias("digest"))
    levels, root = _reduce_levels(top, "all")
    sources = places.join(root.select("all", F.col("digest").alias("root")), "all")
    upper = _paths(levels, "all")
    none = F.array().cast("array<array<string>>")
    if upper is None:
        sources = sources.withColumn("source_levels", none)
    else:
        sources = sources.withColumn("run", F.floor(F.col("source_place") / FAN)).join(
            upper.withColumnRenamed("levels", "source_levels"), ["all", "run"]
        )
    sources = sources.select("source_key", "source_place", "subroot", "source_levels", "root").checkpoint()
    return Manifest(leaves.drop("size"), runs.checkpoint(), sources)


def _steps(levels: str, place: str) -> Column:
    """For each level: its nodes, and the slot among them on the way up from ``place``."""
    return F.transform(
        levels,
        lambda nodes, i: F.struct(
            nodes.alias("nodes"),
            F.call_function("shiftright", F.col(place), 4 * i).bitwiseAND(FAN - 1).cast("int").alias("slot"),
        ),
    )


def verify_documents(docs: DataFrame, manifest: Manifest, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check rows against a manifest, from whatever copy of the dataset they come.

    Returns for each row ``doc_id``; ``leaf, subroot, root`` as listed;
    ``siblings_sha256``, the digest of all nodes beside its way to the root;
    ``folded_root``, to which its present content leads along that way; and
    ``verified``, whether this is the listed root.  A row that the manifest
    does not list has nulls and is not verified.
    """

    def others(step: Column) -> Column:
        return F.concat(F.slice(step["nodes"], 1, step["slot"]), F.slice(step["nodes"], step["slot"] + 2, FAN))

    def fold(digest: Column, step: Column) -> Column:
        before = F.slice(step["nodes"], 1, step["slot"])
        return _joined_digest(F.concat(before, F.array(digest), F.slice(step["nodes"], step["slot"] + 2, FAN)))

    rows = docs.select(
        "doc_id",
        _source_key().alias("source_key"),
        F.col("doc_id").cast("long").alias("id"),
        leaf_digest(fields).alias("claimed"),
    )
    listed = manifest.leaves.withColumnRenamed("doc_id", "id").withColumn("run", F.floor(F.col("place") / FAN))
    steps = F.concat(
        F.coalesce(_steps("levels", "place"), F.array().cast("array<struct<nodes:array<string>,slot:int>>")),
        _steps("source_levels", "source_place"),
    )
    return (
        rows.join(listed, ["source_key", "id"], "left")
        .join(manifest.runs, ["source_key", "run"], "left")
        .join(manifest.sources, "source_key", "left")
        .withColumn("steps", F.when(F.col("leaf").isNotNull(), steps))
        .select(
            "doc_id",
            "leaf",
            F.when(F.col("leaf").isNotNull(), F.col("subroot")).alias("subroot"),
            F.when(F.col("leaf").isNotNull(), F.col("root")).alias("root"),
            _joined_digest(F.flatten(F.transform("steps", others))).alias("siblings_sha256"),
            F.aggregate("steps", F.col("claimed"), fold).alias("folded_root"),
        )
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )

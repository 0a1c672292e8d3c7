"""Link documents whose sets of word shingles are nearly the same, and name their groups.

The join is exact.  Shingles are ordered from rare to common, and two similar
sets must share one of their first few.  Those first shingles form an index:
one list of sets for each shingle, in blocks by set size.

Answers are not worked out pair by pair.  Equal sets are one.  Each list is
first compared with its central set alone, the one whose shingles most others
have; sets that link to it take over its group, and need no comparison with
each other.  Only a set outside that group is then compared with the rest of
the list, and it skips the blocks that the shingle's position in it rules out.
A group of a million copies thus costs a million comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.components import connected_components
from stagewise.llm.words import SPACED, find_words, mix, shingle_hashes, text_slices
from stagewise.session import work_root

RARITY_BITS = 20
RARITY_RUN = 1024
#: Sizes of the sets in one block of an index list differ by less than this factor.
SIZE_STEP = 1.2
PARITY_WORDS = 8
BUNCH = 32
#: At most this many rows of ids are sent to all executors to pick documents; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def shingle_rarity(docs: DataFrame, size: int) -> np.ndarray:
    """A rank from 0 (rare) to 255 for each of 2**20 classes of shingles, counted over all documents.

    Each task folds its documents into one count per class and hands these on
    in short runs of classes, so the sums of all tasks are added up side by side.
    """
    classes = 1 << RARITY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, _ = shingle_hashes(find_words(texts, SPACED), size)
                total += np.bincount((hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=classes)
        if total.any():
            yield from runs({run: own for run, own in enumerate(total.reshape(-1, RARITY_RUN))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(batch.column("run").to_pylist(), batch.column("counts"), strict=True):
                sums[run] = sums.get(run, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield from runs(sums)

    def runs(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(list(sums), pa.int32()), pa.array([own.tobytes() for own in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["run", "counts"])

    counts = docs.select("text").mapInArrow(count, "run int, counts binary")
    total = np.zeros((classes // RARITY_RUN, RARITY_RUN), dtype=np.int64)
    for row in counts.repartition("run").mapInArrow(add, "run int, counts binary").collect():
        total[row["run"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(np.log2(total.ravel() + 1) * 6, 255).astype(np.uint8)


def _sets(texts, size: int, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, rare ones first; the rank leads the hash of each."""
    hashes, bounds = shingle_hashes(find_words(texts, SPACED), size)
    ranks = rarity[(hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)].astype(np.uint64)
    ordered = (ranks << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = np.sort(ordered[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _summaries(rarity: Broadcast, size: int, percent: int):
    """Per document: set size, two checksums of the set, its parity bits, and its first shingles."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                n, one, two, parity, first = [], [], [], [], []
                for own in _sets(texts, size, rarity.value):
                    spread = mix(own.copy())
                    n.append(len(own))
                    one.append(spread.sum(dtype=np.uint64))
                    two.append(np.bitwise_xor.reduce(spread) if len(own) else np.uint64(0))
                    bits = np.bincount((spread & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
                    parity.append(np.packbits((bits & 1).astype(np.uint8)).view(np.int64))
                    needed = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    first.append(own[:needed].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[texts.first_row : texts.first_row + texts.rows],
                        pa.array(n, pa.int64()),
                        pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                        pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
                        pa.array(parity, pa.list_(pa.int64())),
                        pa.array(first, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n", "sum", "xor", "parity", "first"],
                )

    return summarise


def _size_block(n: Column) -> Column:
    """The block of a list in which sets of n shingles stand."""
    return F.floor(F.log(n) / float(np.log(SIZE_STEP)))


def _may_link(n: Column, m: Column, common: Column, percent: int) -> Column:
    """Whether ``common`` shared shingles, or a bound on them, are enough for sets of n and m."""
    return (100 + percent) * common >= percent * (n + m)


def _parity_bound(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs of too unlike sizes, or whose parity bits differ in more places than linked sets' shingles can."""

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("rep").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"p_{name}")
        )

    differing = sum(
        F.bit_count(F.col("p_a")[k].bitwiseXOR(F.col("p_b")[k])) for k in range(PARITY_WORDS)
    )
    total = F.col("n_a") + F.col("n_b")
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(_may_link(F.col("n_a"), F.col("n_b"), F.least("n_a", "n_b"), percent))
        .where(_may_link(F.col("n_a"), F.col("n_b"), (total - differing) / 2, percent))
        .select("a", "b")
    )


def _prefix_bound(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose first shingles have too few in common for linked sets.

    The k-th common shingle of two sets stands behind k - 1 common ones and at
    most all those that are not common, so linked sets of like size share many
    of their first shingles.  32 bits of each are enough: equal bits of unlike
    shingles can only keep a pair that the full comparison then drops.
    """

    def side(name: str) -> DataFrame:
        short = F.transform("first", lambda x: (x.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int"))
        return sets.select(F.col("rep").alias(name), F.col("n").alias(f"n_{name}"), short.alias(f"f_{name}"))

    size_a, size_b = F.size("f_a"), F.size("f_b")
    shared = size_a - F.size(F.array_except("f_a", "f_b"))
    common = shared + F.greatest(F.col("n_a") - size_a, F.col("n_b") - size_b)
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(_may_link(F.col("n_a"), F.col("n_b"), common, percent))
        .select("a", "b")
    )


def _linked(docs: DataFrame, pairs: DataFrame, rarity: Broadcast, size: int, percent: int) -> DataFrame:
    """The pairs that truly link, by comparing their whole sets.

    Partners of one set ``a`` are compared in bunches of about ``BUNCH``, each
    with its own copy of that set, so a set of many partners keeps no task busy
    for long.  Every set is shuffled once per bunch it is in.
    """
    degree = pairs.groupBy("a").agg(F.ceil(F.count("*") / BUNCH).alias("bunches"))
    bunches = pairs.join(degree, "a").select(
        F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), "bunches").alias("bunch"), F.col("b").alias("id")
    )
    places = bunches.union(bunches.select("hub", "bunch", F.col("hub").alias("id")).distinct()).checkpoint()
    few = places.count() <= BROADCAST_IDS
    places_here = F.broadcast(places) if few else places
    ids = places.select(F.col("id").alias("doc_id")).distinct()
    wanted = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = [own.tobytes() for own in _sets(texts, size, rarity.value)]
                own_ids = batch.column("doc_id")[texts.first_row : texts.first_row + texts.rows]
                yield pa.RecordBatch.from_arrays([own_ids, pa.array(sets, pa.binary())], names=["id", "members"])

    def compare(key: tuple, bunch: pa.Table) -> pa.Table:
        ids = bunch["id"].to_pylist()
        sets = [np.frombuffer(members.as_buffer(), dtype=np.uint64) for members in bunch["members"]]
        hub = key[0].as_py()
        x = sets[ids.index(hub)]
        linked = []
        for partner, y in zip(ids, sets, strict=True):
            if partner != hub:
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(x) + len(y) - common):
                    linked.append(partner)
        kind = bunch.schema.field("id").type
        return pa.table({"a": pa.array([hub] * len(linked), kind), "b": pa.array(linked, kind)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = wanted.select("doc_id", "text").mapInArrow(whole_sets, f"id {id_type}, members binary")
    gathered = sets.join(places_here, "id").groupBy("hub", "bunch")
    return gathered.applyInArrow(compare, f"a {id_type}, b {id_type}").checkpoint()


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Two documents link when their sets of distinct ``size``-word shingles have
    at least ``percent`` % of their union in common; a document of fewer words
    has its whole sequence as its one shingle.  ``component_id`` is the smallest
    id that links lead to.  Null, empty and wordless texts have 0 shingles and
    link with nothing.  Rows that share an id should be copies of one row; each
    gets its answer.  A row without an id gets none.  An empty table gives no
    rows, and columns beyond ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select("doc_id", "text")
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs, size))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    summaries = docs.mapInArrow(
        _summaries(rarity, size, percent),
        f"doc_id {id_type}, n long, sum long, xor long, parity array<long>, first array<long>",
    ).checkpoint()
    sets = (
        summaries.where("n > 0 and doc_id is not null")
        .groupBy("n", "sum", "xor")
        .agg(F.min("doc_id").alias("rep"), F.first("parity").alias("parity"), F.first("first").alias("first"))
        .checkpoint()
    )
    # Counting and listing read the same shuffle, as both need all its columns.
    holder = F.struct("rep", "n", "position").alias("holder")
    entries = sets.select("rep", "n", F.posexplode("first").alias("position", "shingle"))
    entries = entries.select("shingle", holder).repartition("shingle")
    shared = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("holder").alias("low"), F.max("holder").alias("high"))
        .where("low <> high")
        .select("shingle", "sets")
    )
    lists = entries.join(shared, "shingle").select("shingle", "holder.*", "sets").checkpoint()
    # The set whose shingles most others have is the one that they were copied from, or nearest to it.
    weights = lists.groupBy("rep").agg(F.sum("sets").alias("weight"))
    pivots = (
        lists.join(weights, "rep")
        .groupBy("shingle")
        .agg(F.max(F.struct("weight", "rep")).alias("central"))
        .select("shingle", F.col("central.rep").alias("pivot"))
    )
    lists = lists.join(pivots, "shingle").checkpoint()

    to_pivot = lists.where("rep <> pivot").select(F.col("pivot").alias("a"), F.col("rep").alias("b"))
    near = _prefix_bound(_parity_bound(to_pivot.distinct(), sets, percent), sets, percent).checkpoint()
    links = _linked(docs, near, rarity, size, percent)
    groups = connected_components(links).checkpoint()

    grouped = (
        lists.join(groups.toDF("rep", "rep_group"), "rep", "left")
        .join(groups.toDF("pivot", "pivot_group"), "pivot", "left")
        .withColumn("own", F.coalesce("rep_group", "rep"))
        .withColumn("outside", F.col("own") != F.coalesce("pivot_group", "pivot"))
        .withColumn("block", _size_block(F.col("n")))
        .where("rep <> pivot")
        .select("shingle", "rep", "n", "position", "own", "outside", "block")
    )
    # Before the first common shingle of two linked sets stand only shingles that they do not share.
    # So the further back a set has a shingle, the fewer sizes its partners can have, and it skips
    # the blocks of all others.
    smallest = F.ceil(F.col("n") * percent / 100)
    largest = F.floor((F.col("n") - F.col("position")) * (100 + percent) / percent) - F.col("n")
    outside = grouped.where(F.col("outside") & (smallest <= largest)).withColumn(
        "block", F.explode(F.sequence(_size_block(smallest), _size_block(largest)))
    )
    x, y = outside.alias("x"), grouped.alias("y")
    needed = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent))
    rest = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.own") != F.col("y.own"))
        & (~F.col("y.outside") | (F.col("x.rep") < F.col("y.rep")))
        & (F.col("x.position") <= F.col("x.n") - needed)
        & (F.col("y.position") <= F.col("y.n") - needed),
    ).select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"))
    rest = _prefix_bound(_parity_bound(rest.distinct(), sets, percent), sets, percent).checkpoint()
    if not rest.isEmpty():
        more = _linked(docs, rest, rarity, size, percent)
        groups = connected_components(links.union(more))

    named = sets.join(groups.toDF("rep", "component"), "rep", "left").select(
        "n", "sum", "xor", F.coalesce("component", "rep").alias("component")
    )
    return summaries.join(named, ["n", "sum", "xor"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )

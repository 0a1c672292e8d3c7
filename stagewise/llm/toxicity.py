"""Score documents for toxicity by the labelled examples most like them.

Examples and documents are TF-IDF vectors over two kinds of terms.  Telling terms
are words, and first letters of words, that toxic examples hold more often; how
strictly they are chosen is settled by cross-validation on the examples.  All
other words that aren't too common count too, but less: they find sound examples
for sound texts, and toxic ones for texts close to them without a telling term.
The index holds, for each term, its examples in blocks and the largest weight
in each block.  A search adds up those largest weights to bound every block,
opens the blocks of highest bound, and then those that can still reach the
nearest examples found.  The result is the exact nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.words import LETTERS, find_words, hash_spans, mix, row_numbers, text_slices
from stagewise.session import work_root

EXAMPLES = 20_000
NEIGHBOURS = 15
PREFIXES = (4, 5, 6)
#: A term is kept if the toxic examples among those with it exceed their usual number by so many
#: standard deviations and make up such a share.  Cross-validation picks one of each.
DEVIATIONS = (6.0, 4.0)
PURITIES = (0.5, 0.6, 0.7, 0.8, 0.9)
FOLDS = 5
BLOCK = 128
#: Blocks that a search opens first.
FIRST_BLOCKS = 8
#: A word is too common to find neighbours by if more examples than this share, and this number, hold it.
COMMON_SHARE, COMMON_NUMBER = 0.01, 50
#: How much words that tell nothing about labels count, next to telling terms.
ORDINARY_WEIGHT = 0.1


def text_terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice (odd) and of their first letters (even), with the row of each."""
    words = find_words(texts, LETTERS)
    rows = row_numbers(words.bounds)
    hashes, owners = [words.hashes | np.uint64(1)], [rows]
    for size in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > size)
        cut = hash_spans(texts.data, words.starts, words.ends, LETTERS, prefix=size)[long]
        hashes.append(mix(cut + np.uint64(size)) & ~np.uint64(1))
        owners.append(rows[long])
    return np.concatenate(hashes), np.concatenate(owners)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges one after the other, and which range each is from."""
    sizes = ends - starts
    own = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(own)) + (starts - np.cumsum(sizes) + sizes)[own], own


class ExampleIndex:
    """Unit vectors of labelled examples, by term and block, and the votes of the nearest ones."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, rows: np.ndarray, places: np.ndarray, tf: np.ndarray, labels: np.ndarray, ids: list) -> None:
        self.terms, self.idf = terms, idf
        weights = (1 + np.log(tf)) * idf[places]
        norms = np.sqrt(np.bincount(rows, weights**2, minlength=len(labels)))
        blank = norms == 0
        #: How often examples without any term are toxic; the answer for such documents.
        self.blank_rate = float((labels[blank].sum() + labels.mean()) / (blank.sum() + 1)) if len(labels) else 0.0
        self.rate = float(labels.mean()) if len(labels) else 0.0
        self.labels, self.ids = labels, ids
        order = np.lexsort((rows, places))
        self.rows = rows[order].astype(np.int32)
        self.weights = (weights / np.maximum(norms, 1e-12)[rows])[order].astype(np.float32)
        # The postings of each term and block, with their largest weight.
        blocks = max(1, -(-len(labels) // BLOCK))
        part = places[order].astype(np.int64) * blocks + self.rows // BLOCK
        first = np.flatnonzero(np.diff(part, prepend=-1))
        part = part[first]
        self.starts = np.append(first, len(order)).astype(np.int32)
        self.blocks = (part % blocks).astype(np.int32)
        self.largest = np.maximum.reduceat(self.weights, first) if len(first) else np.empty(0)
        self.parts = np.searchsorted(part // blocks, np.arange(len(terms) + 1))

    def nearest(self, places: np.ndarray, tf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0, and their cosines; ties go to the earlier one."""
        query = (1 + np.log(tf)) * self.idf[places]
        query = query / np.sqrt((query**2).sum())
        parts, own = _ranges(self.parts[places], self.parts[places + 1])
        weights, blocks = query[own], self.blocks[parts]
        bound = np.bincount(blocks, weights * self.largest[parts])
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        opened = np.zeros(len(bound), dtype=bool)
        opened[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        todo = opened & (bound > 0)
        while todo.any():
            chosen = np.flatnonzero(todo[blocks])
            postings, term = _ranges(self.starts[parts[chosen]], self.starts[parts[chosen] + 1])
            sums = np.bincount(self.rows[postings], weights[chosen][term] * self.weights[postings])
            hit = np.flatnonzero(sums)
            rows, cosines = np.concatenate([rows, hit]), np.concatenate([cosines, sums[hit]])
            if len(rows) > k:
                near = cosines >= np.partition(cosines, -k)[-k] - 1e-11
                rows, cosines = rows[near], cosines[near]
            top = np.lexsort((rows, -np.round(cosines, 12)))[:k]
            rows, cosines = rows[top], cosines[top]
            reach = cosines[-1] - 1e-12 if len(rows) == k else 0.0
            todo = ~opened & (bound > 0) & (bound >= reach)
            opened |= todo
        return rows, cosines

    def vote(self, places: np.ndarray, tf: np.ndarray, k: int) -> tuple[float, list]:
        """The share of toxic neighbours, weighted by cosine, with one vote at the overall rate."""
        rows, cosines = self.nearest(places, tf, k)
        if not len(rows):
            return self.blank_rate, []
        toxic = float((cosines * self.labels[rows]).sum())
        return (toxic + 0.5 * self.rate) / (float(cosines.sum()) + 0.5), [self.ids[r] for r in rows]


def _pick(places: np.ndarray, rows: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each distinct term of each row."""
    keys, counts = np.unique(rows * max(terms, 1) + places, return_counts=True)
    return keys // max(terms, 1), keys % max(terms, 1), counts


def _find(terms: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(terms):
        return _pick(np.empty(0, np.int64), np.empty(0, np.int64), 0)
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    known = terms[at] == hashes
    return _pick(at[known], rows[known], len(terms))


def _telling(n, toxic, share: float, deviations: float, purity: float):
    """Whether terms that ``n`` examples hold, ``toxic`` of them toxic, tell toxic texts; for arrays and columns."""
    excess = toxic - n * share
    spread = max(share * (1 - share), 1e-9)
    return (n >= 3) & (toxic >= n * purity) & (excess > 0) & (excess * excess >= n * (deviations**2 * spread))


def _ordinary(terms: np.ndarray, n: np.ndarray, examples: int) -> np.ndarray:
    """Whether terms are whole words that some examples share, but not too many."""
    return (terms % 2 == 1) & (n >= 3) & (n <= max(COMMON_NUMBER, COMMON_SHARE * examples))


@dataclass
class Examples:
    """Labelled examples as term counts, with the number of examples and toxic ones per fold for each term."""

    terms: np.ndarray
    may_tell: np.ndarray
    n: np.ndarray
    toxic: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    tf: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    ids: list

    def telling(self) -> Examples:
        """The same examples with only the terms that some setting may find telling."""
        own, place = self.may_tell[self.places], np.cumsum(self.may_tell) - 1
        return replace(
            self,
            terms=self.terms[self.may_tell],
            may_tell=self.may_tell[self.may_tell],
            n=self.n[:, self.may_tell],
            toxic=self.toxic[:, self.may_tell],
            rows=self.rows[own],
            places=place[self.places[own]],
            tf=self.tf[own],
        )

    def index(self, deviations: float, purity: float, without: int | None = None) -> ExampleIndex:
        """An index of all examples by all terms, or of those outside one fold by the telling terms alone."""
        used = self.folds != (-1 if without is None else without)
        n, toxic = (x.sum(0) - (0 if without is None else x[without]) for x in (self.n, self.toxic))
        share = float(self.labels[used].mean()) if used.any() else 0.0
        telling = _telling(n, toxic, share, deviations, purity)
        chosen = telling | _ordinary(self.terms, n, used.sum()) if without is None else telling
        idf = (np.log((1 + used.sum()) / (1 + n)) + 1) * np.where(telling, 1.0, ORDINARY_WEIGHT)
        own = used[self.rows] & chosen[self.places]
        rows, places, tf = self.rows[own], self.places[own], self.tf[own]
        # Examples that share their rarest term stand together, so that few blocks have high bounds.
        rank = np.empty(len(idf), dtype=np.int64)
        rank[np.argsort(idf, kind="stable")] = np.arange(len(idf))
        rarest = np.full(len(used), -1)
        np.maximum.at(rarest, rows, rank[places])
        order = np.argsort(rarest, kind="stable")
        order = order[used[order]]
        number = np.zeros(len(used), dtype=np.int32)
        number[order] = np.arange(len(order))
        place = np.cumsum(chosen, dtype=np.int32) - 1
        ids = [self.ids[row] for row in order]
        return ExampleIndex(self.terms[chosen], idf[chosen], number[rows], place[places], tf, self.labels[order], ids)

    def errors(self, deviations: float, purity: float, fold: int) -> tuple[int, int]:
        """Toxic examples of a fold that the other folds miss, and sound ones that they call toxic."""
        index = self.index(deviations, purity, fold)
        scores = np.where(self.folds == fold, index.blank_rate, 0.0)
        at = np.searchsorted(index.terms, self.terms)
        known = np.append(index.terms, np.uint64(0))[at] == self.terms
        known &= at < len(index.terms)
        own = (self.folds[self.rows] == fold) & known[self.places]
        rows, places, tf = self.rows[own], at[self.places[own]], self.tf[own]
        found, first = np.unique(rows, return_index=True)
        for row, a, b in zip(found, first, np.append(first, len(rows))[1:], strict=True):
            scores[row] = index.vote(places[a:b], tf[a:b], NEIGHBOURS)[0]
        wrong = (scores >= 0.5) != (self.labels > 0)
        wrong &= self.folds == fold
        return int((wrong & (self.labels > 0)).sum()), int((wrong & (self.labels == 0)).sum())


def count_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Term counts of at most ``examples`` labelled rows, drawn evenly by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic``; rows without either are left out.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    sample = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("fold", fold).checkpoint()
    names = [f"{kind}{k}" for kind in ("n", "toxic") for k in range(FOLDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, folds = batch.column("toxic").to_numpy(), batch.column("fold").to_numpy()
            for texts in text_slices(batch.column("text")):
                hashes, owners = text_terms(texts)
                once = np.unique(mix(hashes + mix(owners.astype(np.uint64))), return_index=True)[1]
                found, place = np.unique(hashes[once], return_inverse=True)
                own = texts.first_row + owners[once]
                key, size = folds[own] * len(found) + place, FOLDS * len(found)
                sums = [np.bincount(key, minlength=size), np.bincount(key, toxic[own], minlength=size).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), *(pa.array(x) for x in np.concatenate(sums).reshape(2 * FOLDS, -1))],
                    names=["term", *names],
                )

    sizes = {r["fold"]: (r["n"], r["toxic"]) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    every = [sum(x) for x in zip((0, 0), *sizes.values(), strict=True)]
    n, toxic = (sum(F.col(f"{kind}{k}") for k in range(FOLDS)) for kind in ("n", "toxic"))
    wanted = _telling(n, toxic, every[1] / max(every[0], 1), min(DEVIATIONS), min(PURITIES))
    for k, (size, part) in sizes.items():
        share = (every[1] - part) / max(every[0] - size, 1)
        wanted |= _telling(n - F.col(f"n{k}"), toxic - F.col(f"toxic{k}"), share, min(DEVIATIONS), min(PURITIES))
    limit = max(COMMON_NUMBER, COMMON_SHARE * every[0])
    may_tell, wanted = wanted, wanted | (F.col("term").bitwiseAND(1) == 1) & n.between(3, limit)
    chosen = (
        rows.mapInArrow(count, ", ".join(f"{name} long" for name in ["term", *names]))
        .groupBy("term")
        .agg(*(F.sum(name).cast("int").alias(name) for name in names))
        .where(wanted)
        .withColumn("may_tell", may_tell)
        .toArrow()
    )
    terms = chosen["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    counts = np.array([chosen[name].to_numpy()[order] for name in names], dtype=np.int32)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                row, place, tf = _find(terms, *text_terms(texts))
                bounds = np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32)
                part = slice(texts.first_row, texts.first_row + texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name)[part] for name in ("doc_id", "toxic", "fold")),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(place, pa.int32())),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(tf, pa.int32())),
                    ],
                    names=["doc_id", "toxic", "fold", "places", "tf"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, toxic int, fold int, places array<int>, tf array<int>"
    found = rows.mapInArrow(vectors, schema).toArrow().sort_by("doc_id")
    places, tf = found["places"].combine_chunks(), found["tf"].combine_chunks()
    return Examples(
        terms,
        chosen["may_tell"].to_numpy()[order],
        counts[:FOLDS],
        counts[FOLDS:],
        np.repeat(np.arange(len(places), dtype=np.int32), places.value_lengths().to_numpy()),
        places.flatten().to_numpy(),
        tf.flatten().to_numpy().astype(np.float32),
        found["toxic"].to_numpy().astype(np.float64),
        found["fold"].to_numpy(),
        found["doc_id"].to_pylist(),
    )


def fit_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index labelled examples by the terms whose choice labels held-out examples best."""
    spark = docs.sparkSession
    counted = count_examples(docs, labels, examples)
    settings = [(d, p) for d in DEVIATIONS for p in PURITIES]
    shared = spark.sparkContext.broadcast(counted.telling())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial in batch.column("id").to_pylist():
                missed, false = shared.value.errors(*settings[trial // FOLDS], trial % FOLDS)
                yield pa.RecordBatch.from_pydict({"setting": [trial // FOLDS], "missed": [missed], "false": [false]})

    trials = len(settings) * FOLDS
    judged = spark.range(0, trials, 1, trials).mapInArrow(judge, "setting long, missed long, false long")
    wrong = judged.groupBy("setting").agg(F.sum("missed").alias("missed"), F.sum("false").alias("false")).collect()
    shared.destroy()
    best = min(wrong, key=lambda r: (r["missed"] + r["false"], r["missed"], r["setting"]))
    return counted.index(*settings[best["setting"]])


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, score, evidence`` for each document: the chance that it is toxic, and the examples that say so.

    Learns from at most ``examples`` of the rows in ``labels``.  A document
    without any known term, null and empty texts included, scores as such
    examples are labelled, and has no evidence.  Repeated rows score alike, an
    empty table gives no rows, without labels every score is 0, and other
    columns are ignored.
    """
    work_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fit_examples(docs, labels, examples))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ExampleIndex = shared.value
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows, places, tf = _find(index.terms, *text_terms(texts))
                scores = np.full(texts.rows, index.blank_rate)
                evidence: list[list] = [[] for _ in range(texts.rows)]
                own_rows, first = np.unique(rows, return_index=True)
                ends = np.append(first, len(rows))[1:]
                for row, a, b in zip(own_rows, first, ends, strict=True):
                    scores[row], evidence[row] = index.vote(places[a:b], tf[a:b], neighbours)
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[texts.first_row : texts.first_row + texts.rows],
                        pa.array(scores),
                        pa.array(evidence, pa.list_(ids.type)),
                    ],
                    names=["doc_id", "score", "evidence"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, evidence array<{id_type}>")

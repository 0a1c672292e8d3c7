"""Score texts with a probabilistic suffix tree learnt from a corpus.

The tree reads characters as UTF-8 bytes.  A context is the last few bytes, up
to five, and longer ones stay in the tree only where their next-byte
distribution differs enough from the shorter context's.  Each distribution is
smoothed with that of the next shorter context.  A byte is scored in the
longest context of the tree that ends right before it.

Beside it stands the add-one word model, as a base line to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.words import SPACED, TextSlice, find_words, lower_ascii, text_slices
from stagewise.session import work_root

DEPTH = 5
_BITS = 6
_SYMBOLS = 1 << _BITS
_END, _OTHER = _SYMBOLS - 1, _SYMBOLS - 2
#: A context or word this frequent at least is kept in memory, so at most 1 / share of them are.
CONTEXT_SHARE = 1e-5
WORD_SHARE = 2e-6
#: Bits that a context must save over its shorter one, per symbol that it has seen.
GAIN_BITS = 8.0
_END_WORD = np.array([0x5EED], dtype=np.uint64)
_HELD_COUNTS = 2_000_000


def _symbols(texts: TextSlice, symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slice as symbols, each text after DEPTH end marks, and where each text's first byte is."""
    lengths = np.diff(texts.offsets)
    firsts = texts.offsets[:-1] + DEPTH * np.arange(1, texts.rows + 1)
    out = np.full(len(texts.data) + DEPTH * texts.rows + 1, _END, dtype=np.uint8)
    place = np.arange(len(texts.data)) + np.repeat(firsts - texts.offsets[:-1], lengths)
    out[place] = symbol_of[texts.data]
    return out, firsts


def _grams(symbols: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The codes of each byte or end of a text with the DEPTH symbols before it."""
    scored = np.zeros(len(symbols) + 1, dtype=np.int8)
    scored[firsts] += 1
    np.add.at(scored, firsts + lengths + 1, -1)
    at = np.flatnonzero(np.cumsum(scored[:-1]))
    codes = np.zeros(len(at), dtype=np.int64)
    for back in range(DEPTH, -1, -1):
        codes = (codes << _BITS) | symbols[at - back]
    return codes


class _Counter:
    """Adds up counts of keys, folding them together whenever many are held."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.parts.append((found, counts))
        self.held += len(found)
        if self.held > _HELD_COUNTS:
            self.fold()
            self.held = 0

    def fold(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        keys, inverse = np.unique(np.concatenate([p[0] for p in self.parts]), return_inverse=True)
        counts = np.bincount(inverse, weights=np.concatenate([p[1] for p in self.parts]))
        self.parts = [(keys, counts.astype(np.int64))]
        return self.parts[0]


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, dtype=np.int64)
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            total += np.bincount(lower_ascii()[texts.data], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], names=["byte", "n"])


def _symbol_table(training: DataFrame) -> np.ndarray:
    """A symbol for each byte: one of its own for the most frequent ones, one for all others."""
    counts = training.mapInArrow(_count_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    ranked = [r["byte"] for r in counts.where("n > 0").orderBy(F.desc("n"), "byte").limit(_OTHER).collect()]
    table = np.full(256, _OTHER, dtype=np.uint8)
    table[ranked] = np.arange(len(ranked))
    return table[lower_ascii()]


class SuffixTree:
    """Contexts as nodes; row ``node`` of ``longer`` leads to the context with one more byte in front."""

    def __init__(self, symbol_of: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``levels[d]`` holds codes of d context symbols and the next one, with their counts."""
        self.symbol_of = symbol_of
        tables, codes = [], []
        parent_codes, parent_first = np.array([0]), 0
        nodes = 0
        for depth, (grams, counts) in enumerate(levels):
            contexts, row = np.unique(grams >> _BITS, return_inverse=True)
            if depth and not len(contexts):
                break
            seen = np.zeros((max(len(contexts), 1), _SYMBOLS))
            seen[row, grams & (_SYMBOLS - 1)] = counts
            if depth:
                shorter = contexts & ((1 << (_BITS * (depth - 1))) - 1)
                at = np.minimum(np.searchsorted(parent_codes, shorter), len(parent_codes) - 1)
                known = parent_codes[at] == shorter
                contexts, seen, at = contexts[known], seen[known], at[known]
                above = tables[-1][at]
            else:
                contexts = np.array([0])
                above = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            share = (seen + kinds * above) / np.maximum(total + kinds, 1)
            share[(total == 0)[:, 0]] = 1 / _SYMBOLS
            if depth:
                gain = (seen * np.log2(share / above)).sum(1)
                keep = gain >= GAIN_BITS * kinds[:, 0]
                contexts, share = contexts[keep], share[keep]
            if not len(contexts):
                break
            tables.append(share)
            codes.append((contexts, nodes))
            parent_codes, parent_first = contexts, nodes
            nodes += len(contexts)
        # The second half of the nodes are the same contexts once no longer one is known.
        stay = np.arange(nodes, 2 * nodes, dtype=np.int32)
        self.longer = np.repeat(np.concatenate([stay, stay])[:, None], _SYMBOLS, axis=1)
        for depth in range(1, len(codes)):
            contexts, first = codes[depth]
            shorter, shorter_first = codes[depth - 1]
            parent = np.searchsorted(shorter, contexts & ((1 << (_BITS * (depth - 1))) - 1))
            front = contexts >> (_BITS * (depth - 1))
            self.longer[shorter_first + parent, front] = first + np.arange(len(contexts))
        scores = np.log10(np.concatenate(tables))
        scores[:, _OTHER] -= np.log10(max(1, int((symbol_of == _OTHER).sum())))
        self.scores = np.concatenate([scores, scores]).astype(np.float32)

    def score(self, texts: TextSlice) -> np.ndarray:
        """The log10 probability of each text and its end."""
        symbols, firsts = _symbols(texts, self.symbol_of)
        lengths = np.diff(texts.offsets)
        size = len(symbols) - DEPTH
        node = np.zeros(size, dtype=np.int32)
        for back in range(1, DEPTH + 1):
            node = self.longer[node, symbols[DEPTH - back : DEPTH - back + size]]
        values = self.scores[node, symbols[DEPTH:]].astype(np.float64)
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[firsts - DEPTH + lengths + 1] - sums[firsts - DEPTH]


def _learn(training: DataFrame, symbol_of: np.ndarray) -> tuple[SuffixTree, DataFrame]:
    """The tree, and the count of every word, from one pass over the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Counter(), _Counter()
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                symbols, firsts = _symbols(texts, symbol_of)
                grams.add(_grams(symbols, firsts, np.diff(texts.offsets)))
                found = find_words(texts, SPACED).hashes
                words.add(np.concatenate([found, np.repeat(_END_WORD, texts.rows)]).view(np.int64))
        for is_word, counter in ((False, grams), (True, words)):
            keys, counts = counter.fold()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[part]), is_word)), pa.array(keys[part]), pa.array(counts[part])],
                    names=["is_word", "key", "n"],
                )

    counts = (
        training.mapInArrow(count, "is_word boolean, key long, n long")
        .groupBy("is_word", "key")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    grams = counts.where("not is_word")
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = []
    for depth in range(DEPTH + 1):
        level = grams.groupBy(F.col("key").bitwiseAND((1 << (_BITS * (depth + 1))) - 1).alias("gram")).agg(
            F.sum("n").alias("n")
        )
        context = F.shiftright("gram", _BITS)
        frequent = level.groupBy(context.alias("context")).agg(F.sum("n").alias("all"))
        frequent = frequent.where(F.col("all") >= max(2.0, CONTEXT_SHARE * total))
        rows = level.join(frequent, context == F.col("context"), "left_semi").toArrow().sort_by("gram")
        levels.append((rows["gram"].to_numpy(), rows["n"].to_numpy()))
    return SuffixTree(symbol_of, levels), counts.where("is_word").select("key", "n")


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows where ``training`` is true and score all rows.

    Takes ``doc_id``, ``text`` and ``training``.  Returns for each row
    ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the lower-case words and one end per text; ``n_known`` counts
    those that occur in training.  Both scores are log10 probabilities: of the
    words by add-one counts, and of all bytes by the suffix tree.  Null texts
    count as empty, a null ``training`` as true, repeated rows count as often
    as they occur, and without training rows every byte is as likely as any
    other.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(True)).alias("training"))
    training = docs.where("training").select("text")
    tree, words = _learn(training, _symbol_table(training))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= max(2.0, WORD_SHARE * tokens)).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast(
        (tree, frequent["key"].to_numpy(), frequent["n"].to_numpy().astype(np.float64))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = shared.value
        row = TaskContext.get().partitionId() << 36
        logs = np.append(np.log10(counts + 1), 0.0)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts, SPACED)
                own = words.hashes.view(np.int64)
                at = np.searchsorted(keys, own)
                known = np.append(keys, 0)[at] == own
                known &= at < len(keys)
                at[~known] = len(keys)
                sums = np.concatenate([[0.0], np.cumsum(logs[at])])[words.bounds]
                hits = np.concatenate([[0], np.cumsum(known)])[words.bounds]
                rare = np.concatenate([[0], np.cumsum(~known)])[words.bounds]
                part = slice(texts.first_row, texts.first_row + texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + texts.rows)),
                        batch.column("doc_id")[part],
                        batch.column("training")[part],
                        pa.array(np.diff(words.bounds) + 1, pa.int64()),
                        pa.array(np.diff(hits), pa.int64()),
                        pa.array(np.diff(sums)),
                        pa.array(model.score(texts)),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~known])),
                    ],
                    names=["row", "doc_id", "training", "n_tokens", "known", "logs", "score", "rare"],
                )
                row += texts.rows

    scored = docs.mapInArrow(
        score,
        f"row long, doc_id {id_type}, training boolean, n_tokens long, known long, logs double, "
        "score double, rare array<long>",
    ).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    ends = docs.where("training").count()
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("logs")
            + F.coalesce("rare_logs", F.lit(0.0))
            + F.lit(float(np.log10(ends + 1)))
            - F.col("n_tokens") * F.lit(float(np.log10(tokens + kinds + 1)))
        ).alias("base_score"),
        "score",
    )

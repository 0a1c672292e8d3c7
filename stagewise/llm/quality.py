"""Grade documents with an ordinal regression learnt from graded ratings.

All grades share one set of weights over hashed runs of three bytes; ordered
thresholds cut the weighted sum into grades.  A document gets its expected
grade and the chance of reaching a wanted grade, which selects it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.words import TextSlice, text_slices
from stagewise.session import work_root

FEATURES = 2048
RATINGS = 5_000
_SLICE = 500_000


def text_features(texts: TextSlice) -> np.ndarray:
    """One row per text: the square roots of the shares of its hashed three-byte runs."""
    data = texts.data.astype(np.uint32)
    out = np.zeros((texts.rows, FEATURES), dtype=np.float32)
    if len(data) < 3:
        return out
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - 11)
    for row, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
        if b - a >= 3:
            out[row] = np.bincount(codes[a : b - 2], minlength=FEATURES) / (b - a - 2)
    return np.sqrt(out)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class OrdinalModel:
    """P(grade > k) = sigmoid(w x - t_k) with t_0 < t_1 < ..."""

    def __init__(self, features: np.ndarray, grades: np.ndarray, top: int, turns: int = 200, decay: float = 1e-5) -> None:
        self.top = top
        self.weights = np.zeros(FEATURES, dtype=np.float32)
        above = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(top)])
        above = np.clip(above, 1e-3, 1 - 1e-3)
        self.thresholds = np.maximum.accumulate(-np.log(above / (1 - above)) + 1e-6 * np.arange(top))
        if not len(grades):
            return
        self.centre = features.mean(0)
        x = features - self.centre
        rows = np.arange(len(grades))
        first = [np.zeros(FEATURES, dtype=np.float32), np.zeros(top)]
        second = [np.zeros(FEATURES, dtype=np.float32), np.zeros(top)]
        for turn in range(1, turns + 1):
            reach = np.ones((len(grades), top + 2))
            reach[:, 1:-1] = _sigmoid((x @ self.weights)[:, None] - self.thresholds)
            reach[:, -1] = 0
            chance = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-9)
            slope = reach * (1 - reach)
            upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
            step_w = (lower - upper).astype(np.float32) @ x / len(grades) + decay * self.weights
            step_t = np.zeros(top + 2)
            np.add.at(step_t, grades, upper)
            np.add.at(step_t, grades + 1, -lower)
            for own, change, m, v in zip((self.weights, self.thresholds), (step_w, step_t[1:-1] / len(grades)), first, second, strict=True):
                m *= 0.9
                m += 0.1 * change
                v *= 0.99
                v += 0.01 * change**2
                own -= 0.3 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8) / (1 + turn / 50)
            self.thresholds[:] = np.maximum.accumulate(self.thresholds + 1e-9 * np.arange(top))
        self.thresholds = self.thresholds + self.centre @ self.weights

    def reach(self, features: np.ndarray) -> np.ndarray:
        """The chance of each text to have a grade above 0, above 1, and so on."""
        return _sigmoid((features @ self.weights)[:, None] - self.thresholds)


def grade_documents(docs: DataFrame, ratings: DataFrame, wanted: int = 1, most: int = RATINGS) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, selected`` for each document.

    ``ratings`` holds ``doc_id`` and ``grade``, whole numbers from 0 up; at most
    ``most`` of them, drawn evenly by a hash of their ids, are learnt from, and
    rows without either value are left out.  ``tail_probability`` is the chance
    of a grade of at least ``wanted``; documents with an even chance or better
    are selected.  Null and empty texts are graded by the thresholds alone,
    repeated rows alike, an empty table gives no rows, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    rated = rated.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), _SLICE):
                rows = [row.astype(np.float32).tobytes() for row in text_features(texts)]
                grades = batch.column("grade")[texts.first_row : texts.first_row + texts.rows]
                yield pa.RecordBatch.from_arrays([grades, pa.array(rows, pa.binary())], names=["grade", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").orderBy("doc_id")
    found = found.mapInArrow(examples, "grade int, features binary").toArrow()
    grades = found["grade"].to_numpy().astype(np.int64)
    features = np.frombuffer(b"".join(found["features"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    shared = spark.sparkContext.broadcast(OrdinalModel(features, grades, max([wanted, *grades.tolist()])))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), _SLICE):
                reach = shared.value.reach(text_features(texts))
                tail = reach[:, wanted - 1] if wanted else np.ones(texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[texts.first_row : texts.first_row + texts.rows],
                        pa.array(reach.sum(1)),
                        pa.array(tail),
                        pa.array(tail >= 0.5),
                    ],
                    names=["doc_id", "expected_grade", "tail_probability", "selected"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {id_type}, expected_grade double, tail_probability double, selected boolean"
    )

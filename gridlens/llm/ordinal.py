"""Quality classifier: ordinal regression on graded ratings with hashed words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 20
TOKEN = re.compile(r"\w+|[^\w\s]+")
CACHED_TOKENS = 500_000


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words and runs of punctuation, with marks for length and repetition."""
    tokens = TOKEN.findall(text.lower()) if text else []
    found = set(tokens)
    found.add(f" length {len(tokens).bit_length()}")
    found.add(f" distinct {10 * len(found) // (len(tokens) + 1)} {len(tokens).bit_length() // 3}")
    return found


def _hash(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % HASHES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """``P(grade > k) = sigmoid(score - threshold[k])`` with one score for all thresholds.

    The score is the sum of the weights of a text's features, so the same weights
    order all grades and the thresholds cut that order.
    """

    def __init__(self, grades: int):
        self.weights = np.zeros(HASHES, np.float32)
        self.thresholds = np.arange(grades - 1, dtype=float)

    def fit(self, rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.1,
            penalty: float = 2.0, least: int = 3) -> OrdinalModel:
        """Maximum likelihood with a quadratic penalty, by full-batch Adam; features of under ``least`` texts are left out."""
        if not rows:
            return self
        sizes = np.array([len(r) for r in rows])
        flat = np.concatenate(rows)
        used = np.bincount(flat, minlength=HASHES) >= least
        owner = np.repeat(np.arange(len(rows)), sizes)[used[flat]]
        names, flat = np.unique(flat[used[flat]], return_inverse=True)
        k, n = len(self.thresholds), len(rows)
        x = np.zeros(len(names) + k)
        x[len(names):] = self.thresholds
        mean, square = np.zeros_like(x), np.zeros_like(x)
        at = np.arange(n)
        for step in range(1, steps + 1):
            w, cuts = x[: len(names)], np.sort(x[len(names):])
            score = np.bincount(owner, w[flat], n)
            above = np.column_stack([np.ones(n), _sigmoid(score[:, None] - cuts), np.zeros(n)])
            upper, lower = above[at, grades], above[at, grades + 1]
            p = np.maximum(upper - lower, 1e-9)
            slope = -(1 - upper - lower)
            gradient = np.zeros_like(x)
            gradient[: len(names)] = np.bincount(flat, slope[owner], len(names)) + penalty * w
            for j in range(k):
                dens = above[:, j + 1] * (1 - above[:, j + 1]) / p
                gradient[len(names) + j] = dens[grades == j + 1].sum() - dens[grades == j].sum()
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights[names] = x[: len(names)]
        self.thresholds = np.sort(x[len(names):])
        return self

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the last."""
        return _sigmoid(scores[:, None] - self.thresholds)


def rate_documents(docs: DataFrame, ratings: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text",
                   grade_col: str = "grade", sample: int = 10_000, least: float = 0.5) -> DataFrame:
    """``id_col``, ``expected_grade``, ``top_probability`` and ``kept`` of every row.

    ``ratings`` holds whole grades from 0 to ``grades - 1`` by document id. The model is
    fitted on ``sample`` rated documents, chosen by hash of the id; null grades and ratings
    without a document do not count. A document is kept if its probability of the
    highest grade is at least ``least``. Null and empty texts are rated by their length
    alone. Repeated rows are rated alike; other columns are ignored.
    """
    spark = docs.sparkSession
    rated = ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).where(
        F.col("id").isNotNull() & F.col("grade").between(0, grades - 1))
    chosen = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("grade", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted({_hash(t) for t in features(x.as_py())}) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["grade", "hashes"])

    # At most ``sample`` rows, as lists of hashes.
    learnt = texts.mapInArrow(hashed, "grade int, hashes array<int>").toArrow()
    rows = [np.array(x.as_py(), np.int64) for x in learnt.column("hashes")]
    model = OrdinalModel(grades).fit(rows, np.array(learnt.column("grade").to_pylist(), np.int64))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known = shared.value, {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                found = features(text.as_py())
                if len(known) > CACHED_TOKENS:
                    known = {}
                for t in [t for t in found if t not in known]:
                    known[t] = float(m.weights[_hash(t)])
                scores.append(sum([known[t] for t in found]))
            tails = m.tails(np.array(scores, float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= least)],
                [id_col, "expected_grade", "top_probability", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, expected_grade double, top_probability double, kept boolean")

"""Toxicity by multiple-instance learning: a text is toxic if one of its sentences is."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w+")
STEMS = range(5, 9)  # characters of the word beginnings that count beside the word
HASHES = 1 << 20
CACHED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """Hashes of the word's beginnings, by which unseen forms of a known word are recognised, and of the word.

    Every word has equally many, so that a short one can weigh as much as a long one.
    """
    parts = [word] + [word[:n] + "-" if n < len(word) else word for n in STEMS]
    return [zlib.crc32(p.encode("utf-8", "replace")) % HASHES for p in parts]


def sentence_features(text: str) -> list[list[int]]:
    """Features of the distinct words of every sentence."""
    return [[h for w in set(WORD.findall(s)) for h in word_features(w)] for s in SENTENCE.findall(text.lower())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class SentenceModel:
    """``P(toxic) = 1 - (1 - leak) * prod(1 - P(sentence is toxic))`` over the sentences of a text.

    Only the label of a whole text is known, so the product decides which sentences
    must carry it. A sentence's odds grow with the weights of its features; one without
    any weight counts for nothing, so plain texts stay clean at every length. The leak
    stands for texts that are marked without a cause in any sentence.
    """

    def __init__(self):
        self.weights = np.zeros(HASHES, np.float32)
        self.bias, self.leak = -5.0, 0.01

    def spared(self, weight: np.ndarray) -> np.ndarray:
        """Log-probability that a sentence is not toxic, from the summed weights of its features."""
        return np.logaddexp(0, self.bias) - np.logaddexp(0, self.bias + weight)

    def fit(self, in_text: np.ndarray, in_sentence: np.ndarray, features: np.ndarray, toxic: np.ndarray, steps: int = 200,
            rate: float = 0.2, penalty: float = 2.0, least: int = 10, trust: float = 20.0, boost: float = 2.0) -> SentenceModel:
        """Maximum likelihood by full-batch Adam.

        ``toxic`` marks the texts, ``in_text`` gives the text of each sentence and
        ``in_sentence`` the sentence of each of the ``features``. Only features of at least
        ``least`` texts that are twice as common in toxic ones count, and none can make a
        sentence less suspicious: the plain words of a long sentence would hide an insult.
        Weights start at how much commoner a feature is in toxic texts, and a quadratic
        penalty draws them there. Otherwise one sentence that explains a text would leave
        its other toxic sentences without a weight of their own.
        """
        if not toxic.any():
            return self
        n_texts, n_sentences, flat = len(toxic), len(in_text), features
        seen = np.unique(in_text[in_sentence] * HASHES + flat)
        seen_toxic = np.bincount(seen[toxic[seen // HASHES] == 1] % HASHES, minlength=HASHES)
        seen_clean = np.bincount(seen % HASHES, minlength=HASHES) - seen_toxic
        ratio = (seen_toxic + 0.5) / (toxic.sum() + 1) / ((seen_clean + 0.5) / ((toxic == 0).sum() + 1))
        used = ((seen_toxic + seen_clean >= least) & (ratio >= 2))[flat]
        names, flat = np.unique(flat[used], return_inverse=True)
        in_sentence, n = in_sentence[used], len(names)
        start = boost / (len(STEMS) + 1) * np.log(ratio[names]) * seen_toxic[names] / (seen_toxic[names] + trust)
        x = np.concatenate([start, [self.bias, np.log(self.leak)]])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            weight, self.bias = np.bincount(in_sentence, x[flat], n_sentences), x[n]
            leak = min(np.exp(x[n + 1]), 0.5)
            clean = np.bincount(in_text, self.spared(weight), n_texts) + np.log1p(-leak)
            p = np.maximum(-np.expm1(clean), 1e-9)
            # How much the log-likelihood falls when the log-probability of a clean text falls.
            pull = np.where(toxic == 1, -(1 - p) / p, 1.0)
            slope = _sigmoid(self.bias + weight) * pull[in_text]
            gradient = np.zeros_like(x)
            gradient[:n] = np.bincount(flat, slope[in_sentence], n) + penalty * (x[:n] - start)
            gradient[n] = slope.sum() - _sigmoid(self.bias) * pull[in_text].sum()
            gradient[n + 1] = leak / (1 - leak) * pull.sum()
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            x[:n] = np.maximum(x[:n], 0)
        self.weights[names] = x[:n]
        self.bias, self.leak = float(x[n]), float(min(np.exp(x[n + 1]), 0.5))
        return self


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [sentence_features(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.list_(pa.int32())))], ["toxic", "sentences"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", sample: int = 4_000, longest: int = 50_000, limit: float = 0.7) -> DataFrame:
    """``id_col``, ``score``, ``predicted`` and ``offending`` of every row.

    ``labels`` marks documents by id as toxic (1) or not (0); other marks, nulls and
    marks without a document do not count. The model learns from at most ``sample`` marked documents,
    chosen by hash of the id, each text once, and none of over ``longest``
    characters. Whole texts of any length are scored. ``score`` is the probability that
    the text is toxic and ``predicted`` is 1 from ``limit`` on. ``offending`` lists the
    sentences that are likely toxic themselves: first character (from 0), length and score.
    Null and empty texts have no sentence and get the lowest score. Repeated rows
    score alike; other columns are ignored. Without any toxic mark all scores are low.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    chosen = marked.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.char_length("text") <= longest)
             .join(chosen, "id").groupBy("text").agg(F.max("toxic").alias("toxic")).select("toxic", "text"))
    # At most ``sample`` rows, as lists of hashes.
    learnt = texts.mapInArrow(_sentences, "toxic int, sentences array<array<int>>").toArrow()
    sentences = learnt.column("sentences").combine_chunks()
    words = sentences.flatten()
    in_text, in_sentence = (np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy())) for x in (sentences, words))
    model = SentenceModel().fit(in_text, in_sentence, words.flatten().to_numpy(), learnt.column("toxic").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known = shared.value, {}

        def weight(word: str) -> float:
            found = known.get(word)
            if found is None:
                found = known[word] = float(m.weights[word_features(word)].sum())
            return found

        for batch in batches:
            scores, offending = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if len(known) > CACHED_WORDS:
                    known.clear()
                sentences = SENTENCE.findall(text)
                spared = m.spared(np.array([sum(map(weight, set(WORD.findall(s.lower())))) for s in sentences]))
                scores.append(-np.expm1(spared.sum() + np.log1p(-m.leak)))
                found, hit = [], -np.expm1(spared)
                if (hit >= 0.5).any():
                    found = [(at.start(), at.end() - at.start(), float(h)) for at, h in zip(SENTENCE.finditer(text), hit) if h >= 0.5]
                offending.append([{"start": a, "length": n, "score": s} for a, n, s in found])
            scores = np.array(scores, float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= limit).astype(np.int32)), pa.array(offending, kind)],
                [id_col, "score", "predicted", "offending"])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, score double, predicted int, offending array<struct<start: int, length: int, score: double>>")

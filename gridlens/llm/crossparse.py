"""Language identification by cross-parsing: the language whose sample explains a text in fewest phrases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Codes: 0 separates words, 1 stands for letters outside the alphabet, the last one pads.
GAP, OTHER = 0, 1
ALPHABET = 60
# Texts are parsed in pieces of this many characters side by side; a phrase ends with its piece.
PIECE = 512
GROUP_CHARS = 2_000_000


def _char_codes(alphabet: str) -> np.ndarray:
    """Code of every Unicode character, upper case as lower."""
    codes = np.zeros(0x110000, np.uint8)
    known = {c: i + 2 for i, c in enumerate(alphabet)}
    for i in range(len(codes)):
        c = chr(i)
        if c.isalpha():
            codes[i] = known.get(c.lower(), OTHER)
    return codes


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, as a flat table for :func:`count_phrases`.

    Entry ``state + code`` holds the next state (a multiple of ``width``). Where a match
    cannot go on it holds the complement of the state that a new phrase starts in.
    """
    size, link, nexts, last = [0], [-1], [{}], 0
    for c in codes.tolist():
        new = len(size)
        size.append(size[last] + 1)
        link.append(0)
        nexts.append({})
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = new
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if size[q] == size[p] + 1:
                link[new] = q
            else:
                clone = len(size)
                size.append(size[p] + 1)
                link.append(link[q])
                nexts.append(dict(nexts[q]))
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    first = np.zeros(width, np.int32)
    for c, q in nexts[0].items():
        first[c] = q * width
    table = np.tile(~first, (len(size), 1))
    rows = np.repeat(np.arange(len(size)), [len(x) for x in nexts])
    table[rows, np.fromiter((c for x in nexts for c in x), np.int64)] = np.fromiter(
        (q * width for x in nexts for q in x.values()), np.int64)
    table[:, width - 1] = np.arange(len(size)) * width
    return table.ravel().astype(np.int32)


def count_phrases(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of greedy longest matches that each column of ``pieces`` falls into, beyond the first."""
    state = np.zeros(pieces.shape[1], np.int32)
    phrases = np.zeros(pieces.shape[1], np.int32)
    for codes in pieces:
        state += codes
        state = table[state]
        ended = state >> 31
        state ^= ended
        phrases -= ended
    return phrases


class LanguageModel:
    """One substring automaton per language, all from samples of the same length."""

    def __init__(self, samples: dict[str, str], chars: int):
        self.languages = sorted(samples)
        seen = Counter(c for s in samples.values() for c in s.lower() if c.isalpha())
        alphabet = "".join(sorted(c for c, _ in seen.most_common(ALPHABET)))
        self.width = len(alphabet) + 3
        self.codes = _char_codes(alphabet)
        coded = [self._coded(samples[x]) for x in self.languages]
        self.tables = [suffix_automaton(x[:chars], self.width) for x in coded]

    def _coded(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        return codes[(codes != GAP) | (np.concatenate(([1], codes[:-1])) != GAP)]

    def _rates(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per character, by text and language."""
        counts = np.array([-(-len(t) // PIECE) for t in texts])
        pieces = np.full((counts.sum(), PIECE), self.width - 1, np.uint8)
        for text, end in zip(texts, np.cumsum(counts)):
            n = -(-len(text) // PIECE)
            pieces[end - n: end].reshape(-1)[: len(text)] = text
        steps = np.ascontiguousarray(pieces.T)
        starts = np.cumsum(counts) - counts
        phrases = np.column_stack([np.add.reduceat(count_phrases(steps, t), starts) + counts for t in self.tables])
        return phrases / np.array([len(t) for t in texts])[:, None]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of every text. Ties go to the language first in order."""
        coded = [self._coded(t) if t else np.empty(0, np.uint8) for t in texts]
        spoken = [i for i, c in enumerate(coded) if c.any()]
        found: list[tuple[str, float]] = [("und", 0.0)] * len(texts)
        while spoken and self.languages:
            n = max(1, int(np.searchsorted(np.cumsum([len(coded[i]) for i in spoken]), GROUP_CHARS)))
            now, spoken = spoken[:n], spoken[n:]
            rates = self._rates([coded[i] for i in now])
            best = rates.argmin(axis=1)
            weights = 1 / rates ** 4
            scores = weights[np.arange(len(now)), best] / weights.sum(axis=1)
            for i, b, s in zip(now, best.tolist(), scores.tolist()):
                found[i] = (self.languages[b], s)
        return found


def language_samples(labelled: DataFrame, text_col: str, lang_col: str, documents: int, chars: int) -> dict[str, str]:
    """A bounded sample of text per language: excerpts of at most ``documents`` documents, chosen by hash.

    The number of languages counts too: their samples share what 200 languages would take.
    """
    order = Window.partitionBy("lang").orderBy("place")
    rows = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("place")).where("lang is not null")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents).select("lang", "place").distinct()
    each = -(-2 * chars // documents)
    texts = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("place"),
                            F.substring(text_col, 1, each).alias("text"))
    parts = texts.join(chosen, ["lang", "place"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    found: dict[str, list[str]] = {}
    for row in parts.orderBy("place").limit(200 * documents).collect():
        found.setdefault(row["lang"], []).append(row["text"] or "")
    return {lang: " ".join(x) for lang, x in found.items()}


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", documents: int = 100, chars: int = 20_000) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row, from the whole text alone.

    Rows that satisfy ``learn_from`` and have a language are the labelled text; of each
    language a sample of ``chars`` characters from up to ``documents`` documents becomes
    a suffix automaton. A text is cut greedily into the longest phrases found in the sample;
    the language with fewest phrases per character wins. The score is its share of the
    inverse phrase rates (to the fourth power), between 0 and 1. Texts that are null or
    have no letter, and all texts if nothing is labelled, give ``und`` with score 0.
    """
    samples = language_samples(docs.where(learn_from), text_col, lang_col, documents, chars)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples, chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = model.value.predict(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                     pa.array([s for _, s in found], pa.float64())], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")

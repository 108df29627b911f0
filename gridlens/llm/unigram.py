"""Token counts of a unigram tokenizer, by a Viterbi search that keeps counts instead of pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text under a vocabulary of scored pieces.

    Spaces are written as the mark that starts a piece, and a text gets one in front
    unless it begins with a space. The best segmentation has the highest sum of scores;
    of equal ones, each position keeps the one whose last piece starts first. A character
    in no piece scores below every piece and counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {p for p in pieces if len(p) == 1}
        # No piece runs over the start of a word, so words can be counted one by one; the same holds for line ends.
        whole = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self.word = re.compile("(?s).+" if whole else f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.known: dict[str, int] = {}

    def _count(self, word: str) -> int:
        n = len(word)
        best: list[float | None] = [0.0] + [None] * n
        count = [0] * (n + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            matches[end].append(piece)
        for end in range(n):
            top, pieces = None, 0
            for size, score in sorted(matches[end], reverse=True):
                total = best[end + 1 - size] + score
                if top is None or total > top:
                    top, pieces = total, count[end + 1 - size] + 1
            if word[end] not in self.single:
                total = best[end] + self.unknown
                if top is None or total > top:
                    top, pieces = total, count[end] + len(word[end].encode())
            best[end + 1], count[end + 1] = top, pieces
        return count[n]

    def __call__(self, text: str | None) -> int:
        """Number of tokens; null and empty texts have none."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        words = self.word.findall(text if text[0] == SPACE else SPACE + text)
        known = self.known
        try:
            return sum([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in {w for w in words if w not in known}:
                known[w] = self._count(w)
            return sum([known[w] for w in words])


def piece_scores(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


_counters: dict[str, UnigramCounter] = {}


def unigram_counter(path: str) -> UnigramCounter:
    """The counter of a vocabulary file; a worker process keeps it from task to task."""
    if path not in _counters:
        _counters[path] = UnigramCounter(piece_scores(path))
    return _counters[path]


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` of every row, counted over the whole text.

    Null and empty texts have no token; repeated rows are counted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = unigram_counter(vocabulary)
        for batch in batches:
            n = pa.array((count(t.as_py()) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n], [id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint")

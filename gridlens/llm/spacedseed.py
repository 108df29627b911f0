"""Benchmark decontamination by spaced seeds: passages are found although some words were substituted."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word offsets that each mask compares; the positions between are ignored. Together they hit
# every stretch of 10 to 16 words of which at most a fifth were substituted.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5), (0, 1, 2, 3, 7), (0, 3, 5, 6, 7))
SHORTEST = 10
# Items of five to nine words are looked up by their first five words and must agree in full.
FIRST_WORDS = (0, 1, 2, 3, 4)
# Characters of benchmark text held in every worker at once; more are searched block by block.
BLOCK_CHARS = 16_000_000
# Seed hits that are expanded to alignments at once.
EXPANDED = 1_000_000
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return WORD.findall(text.lower()) if text else []


def _keys(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions where all masked words are known (non-zero), and the hash of those words."""
    n = max(0, len(ids) - mask[-1])
    at = np.flatnonzero(np.logical_and.reduce([ids[m: m + n] > 0 for m in mask]))
    key = np.zeros(len(at), np.uint64)
    for m in mask:
        key = (key ^ ids[at + m].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return at, key


def _first_of_runs(at: np.ndarray, key: np.ndarray, reach: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Leave out seeds that repeat one of the last ``reach`` words' seeds, as in a word said over and over.

    The start of such a run aligns it; all pairs of its members would grow with its square.
    """
    again = np.zeros(len(at), bool)
    for step in range(1, min(reach, len(at) - 1) + 1):
        again[step:] |= (key[step:] == key[:-step]) & (at[step:] - at[:-step] <= reach)
    return at[~again], key[~again]


class SeedIndex:
    """Benchmark items as word numbers, with the sorted seed hashes of every mask."""

    def __init__(self, items: list[tuple[object, str | None]], window: int, agreement: float):
        texts = [(name, words) for name, text in items if len(words := words_of(text)) >= len(FIRST_WORDS)]
        self.names = [name for name, _ in texts]
        self.window, self.agreement = window, agreement
        self.numbers: dict[str, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
                      for _, words in texts]
        # A zero, which is no word, ends each item, so that no seed spans two of them.
        flat = np.concatenate([np.append(x, 0) for x in self.items]) if texts else np.zeros(0, np.int64)
        self.starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in self.items]))).astype(np.int64)
        self.seeds = []
        for mask in MASKS:
            at, key = _first_of_runs(*_keys(flat, mask))
            order = np.argsort(key, kind="stable")
            self.seeds.append((mask, key[order], at[order]))
        at, key = _keys(flat, FIRST_WORDS)
        short = np.isin(at, [start for start, item in zip(self.starts, self.items) if len(item) < SHORTEST])
        order = np.argsort(key[short], kind="stable")
        self.seeds.append((FIRST_WORDS, key[short][order], at[short][order]))

    def _alignments(self, ids: np.ndarray) -> np.ndarray:
        """Distinct (item, offset of the item's first word in the document) with a seed hit."""
        found = []
        for mask, keys, places in self.seeds:
            if not len(keys):
                continue
            at, key = _keys(ids, mask)
            lo, hi = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            at, key, lo, hi = (x[hi > lo] for x in (at, key, lo, hi))
            if len(at) > 1 and mask != FIRST_WORDS:
                first = np.isin(at, _first_of_runs(at, key)[0])
                at, lo, hi = at[first], lo[first], hi[first]
            parts = np.cumsum(hi - lo) // EXPANDED
            for hit in np.split(np.arange(len(at)), np.flatnonzero(np.diff(parts)) + 1) if len(at) else ():
                counts = (hi - lo)[hit]
                steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place = places[np.repeat(lo[hit], counts) + steps]
                item = np.searchsorted(self.starts, place, "right") - 1
                found.append(np.unique(np.column_stack([item, np.repeat(at[hit], counts) - (place - self.starts[item])]), axis=0))
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)

    def _passages(self, windows: list[int], width: int, same: np.ndarray) -> list[list[int]]:
        """First and end of each passage: touching windows are joined as long as the whole still agrees."""
        found: list[list[int]] = []
        for at in windows:
            if not found or at > found[-1][1]:
                found.append([at, at + width])
            elif same[at + width] - same[found[-1][0]] >= self.agreement * (at + width - found[-1][0]):
                found[-1][1] = at + width
            elif at == found[-1][1]:
                found.append([at, at + width])
        return found

    def search(self, text: str | None) -> list[tuple[object, int, int, float]]:
        """``(item, first word, words, agreement)`` of every passage that the text shares with an item."""
        ids = np.fromiter((self.numbers.get(w, 0) for w in words_of(text)), np.int64)
        found = []
        for item, offset in self._alignments(ids).tolist():
            theirs = self.items[item]
            width = min(self.window, len(theirs))
            a, b = max(0, -offset), min(len(theirs), len(ids) - offset)
            if b - a < width:
                continue
            same = np.concatenate(([0], np.cumsum(theirs[a:b] == ids[a + offset: b + offset])))
            share = (same[width:] - same[:-width]) / width
            good = np.flatnonzero(share >= (self.agreement if len(theirs) >= SHORTEST else 1.0))
            for first, last in self._passages(good.tolist(), width, same):
                found.append((self.names[item], offset + a + first, last - first, float(same[last] - same[first]) / (last - first)))
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", window: int = 16,
                    agreement: float = 0.8, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per benchmark passage found in a document; clean documents have none.

    Columns: ``id_col``, ``item_col``, ``start`` (its first word in the document),
    ``n_words`` and ``agreement``. A passage is a stretch of ``window`` words (or a
    whole shorter item) of which at least the share ``agreement`` equals the item's
    words at the same places, widened while that holds. Items of five to nine words
    must occur word for word; shorter ones are everyday phrases and no evidence. Null
    and empty texts hold no passage; repeated rows and items are each reported; other
    columns are ignored.

    Documents are read in place, without a shuffle. Workers hold one block of the
    benchmark at a time, so its size is bounded by ``block_chars`` whatever the
    benchmark's; a larger one takes one pass over the documents per block.
    """
    spark = docs.sparkSession
    types = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}"
    schema = f"{types}, start bigint, n_words bigint, agreement double"
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // block_chars) or 1
    rows = docs.select(id_col, text_col)
    found = None
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        index = spark.sparkContext.broadcast(SeedIndex([tuple(r) for r in mine.collect()], window, agreement))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(name.as_py(), *hit) for name, text in zip(*batch.columns) for hit in index.value.search(text.as_py())]
                if hits:
                    names, item, start, n, share = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, batch.column(0).type), pa.array(item), pa.array(start, pa.int64()),
                         pa.array(n, pa.int64()), pa.array(share, pa.float64())],
                        [id_col, "item", "start", "n_words", "agreement"])

        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("item", item_col)

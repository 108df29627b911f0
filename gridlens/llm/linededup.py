"""Corpus-wide removal of repeated and nearly repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.staging import Staging

# A shingle is eight UTF-8 bytes, which is one machine word.
SHINGLE = 8
BANDS, ROWS = 7, 4
SEED = 42
# Lines compared at once in one task; larger buckets are split into tiles of this size.
TILE = 2000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every shingle; a line must have at least ``SHINGLE`` bytes."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    text = b"".join(lines)
    words = np.ndarray((len(text) - SHINGLE + 1,), "<u8", text, 0, (1,))
    owner = np.repeat(np.arange(len(lines)), sizes)[: len(words)]
    ends = np.repeat(np.cumsum(sizes), sizes)[: len(words)]
    inside = np.arange(len(words)) + SHINGLE <= ends
    return owner[inside], _mix(words[inside])


def band_keys(lines: list[bytes]) -> np.ndarray:
    """MinHash band keys of each line, as an array of ``BANDS`` columns.

    One hash per shingle serves all: it picks a bin, and each bin keeps its least
    hash. An empty bin takes over the value of the next filled one.
    """
    bins = BANDS * ROWS
    owner, hashes = shingles(lines)
    least = np.full(len(lines) * bins, EMPTY)
    np.minimum.at(least, owner * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    least = least.reshape(-1, bins)
    while (empty := least == EMPTY).any():
        after = np.roll(least, -1, axis=1)
        least = np.where(empty & (after != EMPTY), after + np.uint64(1), least)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    keys += np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
    return keys.view(np.int64)


def normalised(line: bytes) -> bytes:
    return b" ".join(line.lower().split())


def similar_links(lines: list[bytes], names: list[int], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all lines which chains of pairs with a Jaccard similarity of at least ``similarity`` connect."""
    sets = [set(np.ndarray((len(x) - SHINGLE + 1,), "<u8", x, 0, (1,)).tolist()) for x in lines]
    rest, found = list(range(len(lines))), []
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and rest:
            x, left = todo.pop(), []
            mine, n = sets[x], len(sets[x])
            for y in rest:
                m = len(sets[y])
                if min(n, m) >= similarity * max(n, m) and (c := len(mine & sets[y])) >= similarity * (n + m - c):
                    found.append((names[x], names[y]))
                    todo.append(y)
                else:
                    left.append(y)
            rest = left
    return found


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct ``(band, line)`` rows of bands that several lines share; the input is sorted by both."""
    band, line = np.empty(0, np.int64), np.empty(0, np.int64)

    def members(band: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
        same = band[1:] == band[:-1]
        keep = np.concatenate((same, [False])) | np.concatenate(([False], same))
        return pa.RecordBatch.from_arrays([pa.array(band[keep]), pa.array(line[keep])], ["band", "line"])

    for batch in batches:
        if not batch.num_rows:
            continue
        band, line = (np.concatenate([old, new.to_numpy()]) for old, new in zip((band, line), batch.columns))
        new = np.concatenate(([True], (band[1:] != band[:-1]) | (line[1:] != line[:-1])))
        band, line = band[new], line[new]
        cut = int(np.searchsorted(band, band[-1]))
        if cut:
            yield members(band[:cut], line[:cut])
        band, line = band[cut:], line[cut:]
    if len(band):
        yield members(band, line)


def _links(candidates: DataFrame, similarity: float) -> DataFrame:
    """Verified links ``(a, b)`` between lines ``(bucket, line, text)`` of the same bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, lines, texts = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            found = similar_links([normalised(t) for t in texts], lines, similarity) if len(lines) > 1 else []
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for bucket, line, text in zip(*[c.to_pylist() for c in batch.columns]):
                if bucket != now:
                    yield from links()
                    now, lines, texts = bucket, [], []
                lines.append(line)
                texts.append(text)
        yield from links()

    return (candidates.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a bigint, b bigint"))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                      tile: int = TILE) -> DataFrame:
    """``id_col``, ``text`` without repeated lines, ``n_lines`` and ``n_dropped`` of every row.

    Lines are linked if they are equal, or if their sets of eight-byte shingles (of
    the lower-cased line) have a Jaccard similarity of at least ``similarity``; of every component
    only the line that comes first by document id and line number stays. MinHash
    bands propose the pairs and find those at the limit with probability 0.97, closer ones
    almost surely; every proposed pair is verified on the whole line. A line too short for a
    shingle is linked to equal lines only, and blank lines all stay. A null text stays null and has no line. Rows equal
    in id and text count as one document and are treated alike. Other columns are ignored.

    Equal lines are merged before anything is compared, and buckets of more than
    ``tile`` lines are compared tile by tile, so no line's popularity gathers in one task.
    """
    staging = Staging(docs.sparkSession, "lines")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("doc", F.struct("id", F.xxhash64("text").alias("h")))
    every = rows.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "text"))
    filled = every.where(F.btrim("text", F.lit(" \t\x0b\x0c\r")) != "").withColumn("line", F.xxhash64("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                texts = {x for t in whole.column(0)[at: at + 500].to_pylist() if t for x in t.split(b"\n") if len(x) >= SHINGLE}
                texts = [(x, n) for x in texts if len(n := normalised(x)) >= SHINGLE]
                if texts:
                    bands = band_keys([n for _, n in texts])
                    names = np.array([xxhash.xxh64_intdigest(x, SEED) for x, _ in texts], np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(bands.ravel()), pa.array(np.repeat(names, BANDS))], ["band", "line"])

    bands = rows.select(F.col("text").cast("binary")).mapInArrow(keys, "band bigint, line bigint")
    members = staging.write(bands.repartition("band").sortWithinPartitions("band", "line").mapInArrow(
        _shared, "band bigint, line bigint"))
    # Close lines share most of their bands; bands with the same lines are compared once.
    alike = members.groupBy("band").agg(F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("lines"))
    members = staging.write(members.join(alike.groupBy("lines").agg(F.min("band").alias("band")), "band").select("band", "line"))
    large = members.groupBy("band").count().where(F.col("count") > tile).select("band", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    mine = F.pmod("line", F.col("tiles").cast("long")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.xxhash64("band", F.least(mine, j), F.greatest(mine, j)))
    dealt = members.join(large, "band", "left").select("line", F.explode(
        F.when(F.col("tiles").isNull(), F.array("band")).otherwise(pairs)).alias("bucket"))
    texts = filled.join(members.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.min(F.col("text").cast("binary")).alias("text"))
    links = _links(dealt.join(texts, "line").select("bucket", "line", "text"), similarity)
    roots = connected_components(links, staging)

    places = filled.select("line", F.struct("doc", "no").alias("place"))
    firsts = places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    grouped = firsts.join(roots.withColumnRenamed("node", "line"), "line", "left").where("n > 1 or root is not null")
    grouped = staging.write(grouped.select("line", "first", F.coalesce("root", "line").alias("root")))
    kept = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("kept")), "root").select("line", "kept")
    dropped = (places.join(kept, "line").where("place != kept").groupBy("place.doc").agg(F.collect_set("place.no").alias("gone")))
    same = F.col("d.doc.h").eqNullSafe(F.col("g.doc.h")) & F.col("d.doc.id").eqNullSafe(F.col("g.doc.id"))
    lines = F.split("d.text", "\n")
    # The split text is bound once; the numbers of the lines that stay are found by hash.
    stay = F.transform(F.array(lines), lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "gone"), lambda i: F.get(x, i)))
    left = F.get(stay, F.lit(0))
    return rows.alias("d").join(dropped.alias("g"), same, "left").select(
        F.col("d.id").alias(id_col), F.when(F.col("gone").isNull(), F.col("d.text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))

"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.staging import Staging

BITS = 64
SEED = 42
# Fingerprints compared at once in one task; larger groups are split into tiles of this size.
TILE = 8192


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased;
    shingles are ``shingle`` consecutive words joined by single spaces, repeats
    included, or the whole sequence if it is shorter. A bit is set if it is set
    in more than half of the shingles' XXH64 values. No word gives zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(),
                                                                 ends[k - 1:].tolist())), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fp)`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fp bigint")


def key_masks(distance: int, n: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree under at least one of them.

    With ``distance + s`` blocks, ``distance`` differing bits leave ``s`` blocks
    untouched, so every choice of ``s`` blocks is one mask. ``s`` is the least
    that makes masks wide enough to tell ``n`` fingerprints apart; any ``s``
    finds the same pairs.
    """
    s = 1
    while BITS * s // (distance + s) < np.log2(max(n, 2)) - 1 and s < BITS // 2 - distance:
        s += 1
    bounds = np.linspace(0, BITS, distance + s + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(bounds)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, s)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _close(a: np.ndarray, b: np.ndarray | np.int64, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _links(fps: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect all fingerprints of one group which chains of close pairs connect (a spanning forest)."""
    rest, found = fps, []
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            x = todo.pop()
            near = _close(rest, x, distance)
            if near.any():
                hit, rest = rest[near], rest[~near]
                found.append(np.column_stack([np.full(len(hit), x), hit]))
                todo.extend(hit)
    return found


def close_links(groups: np.ndarray, fps: np.ndarray, distance: int, narrow: int = 8) -> np.ndarray:
    """Links between close fingerprints of equal group; rows must be sorted by group.

    Small groups are compared by array offsets, all of them together; each larger
    group is searched from its first member outwards and yields at most one link
    per member.
    """
    edge = np.flatnonzero(np.diff(groups)) + 1
    starts, sizes = np.concatenate(([0], edge)), np.diff(np.concatenate(([0], edge, [len(fps)])))
    found = []
    for a, n in zip(starts[sizes > narrow].tolist(), sizes[sizes > narrow].tolist()):
        found += _links(fps[a: a + n], distance)
    small = np.repeat(sizes <= narrow, sizes)
    g, f = groups[small], fps[small]
    for step in range(1, min(narrow, len(f))):
        hit = (g[step:] == g[:-step]) & _close(f[step:], f[:-step], distance)
        found.append(np.column_stack([f[:-step][hit], f[step:][hit]]))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (group, fingerprint) rows, cut only where the group changes."""
    kept = [np.empty(0, np.int64), np.empty(0, np.int64)]
    for batch in batches:
        now = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
        cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        kept = [x[cut:] for x in now]
        if cut:
            yield now[0][:cut], now[1][:cut]
    if len(kept[0]):
        yield kept[0], kept[1]


def fingerprint_links(fps: DataFrame, distance: int, n: int, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``fp`` exactly as all pairs within ``distance`` would.

    Every fingerprint goes to one group per mask. A group of more than ``tile``
    members is cut into tiles, and each pair of tiles becomes a group of its own,
    so no task gathers an unbounded group and no pair is missed.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("m"))
                      for i, m in enumerate(key_masks(distance, n))])
    keyed = (fps.select("fp", F.explode(masks).alias("k"))
             .select("fp", F.xxhash64("k.i", F.col("fp").bitwiseAND(F.col("k.m"))).alias("g")))
    large = (keyed.groupBy("g").count().where(F.col("count") > tile)
             .select("g", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    mine: Column = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("tiles").cast("long")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda j: F.xxhash64("g", F.least(mine, j), F.greatest(mine, j)))
    dealt = (keyed.join(large, "g", "left")
             .select("fp", F.explode(F.when(F.col("tiles").isNull(), F.array("g")).otherwise(pairs)).alias("g")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, values in _whole_groups(batches):
            found = np.unique(close_links(groups, values, distance), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (dealt.select("g", "fp").repartition("g").sortWithinPartitions("g")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links, the document's
    own included. Equal fingerprints are compared once, whatever the number of
    copies. Null and empty texts have fingerprint zero and are linked like any
    other. A null id is never a component id; a component of null ids only has a
    null one. Other columns are ignored; an empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    staging = Staging(spark, "simhash")
    rows = staging.write(with_fingerprint(docs, id_col, text_col, shingle))
    nodes = staging.write(rows.groupBy("fp").agg(F.min("id").alias("least_id")))
    links = fingerprint_links(nodes.select("fp"), distance, nodes.count())
    roots = connected_components(links, staging)
    placed = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = (placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
             .select("fp", "component_id"))
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Conversation prefix trie: what conversations share from their first turn on, with totals over every subtree.

Each conversation becomes one row with the digests of its turns. Sorted by them, the
rows run through the trie from left to right, so a range of rows is a shard: all nodes
but those on its first and last path lie wholly within it, however many conversations
share a first turn or are equal.

Within a shard, and then across the shards' open nodes, totals pass to the parents by
time-forward processing: Spark sorts the nodes by falling depth, and each node leaves
its totals in a queue, from which its parent takes them when its turn comes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.staging import Staging

DIGEST = 16  # bytes of a turn's digest
HELD_ROWS = 200_000  # rows that a queue keeps in memory
ID_PIECE = 100_000  # conversation ids that are written as one piece of text
ROWS = 20_000  # rows of an output batch
WORD = r"[^\x20\x09-\x0D]+"

# A node on its way up. ``place`` and ``parent`` order the nodes of a level. ``path`` names an
# open node, which other shards may hold too, and ``parent_path`` an open parent. A row with
# ``ids`` is a piece of the list of conversations that end at the open node ``path``.
NODE = {
    "depth": "long", "place": "binary", "parent": "binary", "path": "binary", "parent_path": "binary", "words": "long",
    "conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long",
    "ends_sha256": "string", "parent_conv_id": "long", "first_id": "long", "ids": "string"}
(DEPTH, PLACE, PARENT, PATH, PARENT_PATH, WORDS, CONV, CONVS, CHILDREN, LEAVES, SAVED, SHA, PARENT_CONV, FIRST_ID,
 IDS) = range(len(NODE))
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in NODE.items())
_ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _batches(rows: Iterator[list]) -> Iterator[pa.RecordBatch]:
    held: list[list] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, NODE.values())], list(NODE))

    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


class SpillingQueue:
    """A priority queue that moves its rows to sorted temporary files when it outgrows its memory.

    The files belong to the running task alone and vanish with it.
    """

    def __init__(self, held: int):
        self.held, self._heap, self._runs, self._added = held, [], [], 0

    def push(self, key: tuple, row: list) -> None:
        self._added += 1
        heapq.heappush(self._heap, (key, self._added, row))
        if len(self._heap) > self.held:
            self._heap.sort()
            file = tempfile.TemporaryFile()
            for entry in self._heap:
                pickle.dump(entry, file, pickle.HIGHEST_PROTOCOL)
            file.seek(0)
            self._heap = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self._runs, (*pickle.load(file), file))
        except EOFError:
            file.close()

    def take(self, key: tuple) -> Iterator[list]:
        """Remove and return all rows with the smallest key, if that is ``key``."""
        while self._heap and self._heap[0][0] == key:
            yield heapq.heappop(self._heap)[2]
        while self._runs and self._runs[0][0] == key:
            *_, row, file = heapq.heappop(self._runs)
            self._advance(file)
            yield row


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two conversations have in common."""
    if a == b:
        return len(a) // DIGEST
    n, most = 0, min(len(a), len(b))
    while n < most and a[n:n + DIGEST] == b[n:n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def _id_pieces(path: bytes, depth: int, ids: list[int]) -> Iterator[list]:
    for i in range(0, len(ids), ID_PIECE):
        row = [None] * len(NODE)
        row[DEPTH], row[PATH], row[FIRST_ID], row[IDS] = depth, path, ids[i], ",".join(map(str, ids[i:i + ID_PIECE]))
        yield row


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, from ``(conv_id, path, words)`` sorted by path and id.

    A node is written when the walk leaves it. The conversations that end at it come
    first among its members, by rising id. Nodes on the first and the last path are open.
    """
    def walk() -> Iterator[list]:
        stack: list[tuple[list, list[int]]] = []
        before, made, on_first = b"", 0, True

        def leave(is_open: bool) -> Iterator[list]:
            node, ids = stack.pop()
            if is_open or node[PATH] is not None:
                end = node[DEPTH] * DIGEST
                node[PATH] = hashlib.md5(before[:end]).digest()
                node[PARENT_PATH] = hashlib.md5(before[:end - DIGEST]).digest() if end else None
                yield from _id_pieces(node[PATH], node[DEPTH], ids)
            else:
                node[SHA] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            yield node

        for batch in batches:
            for conv_id, path, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
                shared = _shared_turns(before, path)
                while len(stack) > shared + 1:
                    yield from leave(False)
                for depth in range(len(stack), len(path) // DIGEST + 1):
                    node = [None] * len(NODE)
                    node[DEPTH], node[PLACE], node[PARENT] = depth, made.to_bytes(8, "big"), stack[-1][0][PLACE] if stack else None
                    node[WORDS] = words[depth - 1] if depth else 0
                    node[CONVS] = node[CHILDREN] = node[LEAVES] = node[SAVED] = 0
                    node[PATH] = b"" if on_first else None
                    stack.append((node, []))
                    made += 1
                node, ids = stack[-1]
                node[CONVS] += 1
                node[CONV] = conv_id if node[CONV] is None else node[CONV]
                ids.append(conv_id)
                before, on_first = path, False
        while stack:
            yield from leave(True)

    return _batches(walk())


def pass_totals_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes of one shard, which come by falling depth and rising place.

    A node leaves its row and its totals to its parent. The parent adds up the totals,
    then it knows its own smallest conversation and writes its children's rows. An open
    node is written with what this shard adds to it.
    """
    def walk() -> Iterator[list]:
        rows, totals = SpillingQueue(HELD_ROWS), SpillingQueue(HELD_ROWS)
        key, held = None, None  # totals of neighbouring siblings are added up before they are queued

        for batch in batches:
            for node in map(list, zip(*(c.to_pylist() for c in batch.columns))):
                if node[IDS] is not None:
                    yield node
                    continue
                at = (-node[DEPTH], node[PLACE])
                if key is not None and key <= at:
                    totals.push(key, held)
                    key = None
                for conv_id, *sums in totals.take(at):
                    node[CONV] = conv_id if node[CONV] is None else min(node[CONV], conv_id)
                    for i, x in zip((CONVS, CHILDREN, LEAVES, SAVED), sums):
                        node[i] += x
                for child in rows.take(at):
                    if node[PATH] is None:
                        child[PARENT_CONV] = node[CONV]
                    else:
                        child[PARENT_PATH] = node[PATH]
                    yield child
                if node[PATH] is not None:
                    yield node
                    continue
                node[LEAVES] = node[LEAVES] or 1
                node[SAVED] += (node[CONVS] - 1) * node[WORDS]
                if node[PARENT] is None:
                    yield node
                    continue
                up = (1 - node[DEPTH], node[PARENT])
                rows.push(up, node)
                if key == up:
                    held = [min(held[0], node[CONV]), held[1] + node[CONVS], held[2] + 1, held[3] + node[LEAVES], held[4] + node[SAVED]]
                else:
                    if key is not None:
                        totals.push(key, held)
                    key, held = up, [node[CONV], node[CONVS], 1, node[LEAVES], node[SAVED]]

    return _batches(walk())


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each open node's whole list of ids, from its pieces in order."""
    def digest(path: bytes, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([state.hexdigest()])], ["path", "sha"])

    path, state = None, None
    for batch in batches:
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now == path:
                state.update(b",")
            else:
                if path is not None:
                    yield digest(path, state)
                path, state = now, hashlib.sha256()
            state.update(ids.encode())
    if path is not None:
        yield digest(path, state)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that starts with the sequence and ``depth`` its
    number of turns; together they name the node. ``parent_conv_id`` is the parent's
    ``conv_id``, null for the root. ``n_convs`` counts the conversations, ``n_children``
    the next turns, ``n_leaves`` the nodes of the subtree without a next turn.
    ``saved_tokens`` is the number of words that need not be read again when each node of
    the subtree is read once. ``ends_sha256`` is the SHA-256 of the comma-separated,
    rising ids of the conversations that end here.

    Turns are ordered by ``turn_col``, null first, and by their digest where that is equal;
    a turn stored twice counts twice. A null role or text is empty. ``conversations`` may
    name further ids, for those without turns. Rows with a null id are left out, other
    columns ignored, and without a conversation the trie has no node, not even a root.

    A conversation must fit in a task, as must the ids that end at one node of a shard. Open
    nodes are at most two paths for each shard; their totals meet in one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.lit(None).alias("t")))
    sequences = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))

    staging = Staging(turns.sparkSession, "prefix-trie")
    by_level = [F.desc("depth"), F.asc("place")]
    shards = staging.write(
        sequences.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(shard_nodes, _SCHEMA)
        .sortWithinPartitions(*by_level).mapInArrow(pass_totals_up, _SCHEMA))

    ends = (shards.where("ids is not null").select("path", "ids", "first_id").repartition("path")
            .sortWithinPartitions("path", "first_id").select("path", "ids").mapInArrow(_joined_ids, "path binary, sha string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shards.where("path is not null and ids is null").groupBy("path").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent_path", "words")], F.min("conv_id").alias("conv_id"), *sums).join(ends, "path", "left")
    known = {"place": F.col("path"), "parent": F.col("parent_path"), "ends_sha256": F.coalesce("sha", F.sha2(F.lit(""), 256)),
             **{c: F.col(c) for c in ("depth", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}}
    opened = merged.select(*[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in NODE.items()])
    top = staging.write(opened.coalesce(1).sortWithinPartitions(*by_level).mapInArrow(pass_totals_up, _SCHEMA))

    closed = shards.where("path is null")
    below_open = closed.where("parent_path is not null").drop("parent_conv_id").join(
        top.select(F.col("place").alias("parent_path"), F.col("conv_id").alias("parent_conv_id")), "parent_path")
    return (top.select(*RESULT).unionByName(closed.where("parent_path is null").select(*RESULT))
            .unionByName(below_open.select(*RESULT)))

"""The conversation trie against a plain version on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from gridlens.llm import prefixtrie
from gridlens.llm.prefixtrie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain(conversations):
    """All nodes from lists of (role, text) per conversation."""
    members, children, leaves, saved, rows = defaultdict(list), defaultdict(list), {}, {}, []
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: few different turns, a third of all conversations equal, some without turns."""
    draw = random.Random(5)
    turns = [("user", "hello there"), ("user", "hello"), ("bot", "a  b c"), ("bot", ""), ("", "a b"), ("user", "é 字")]
    made = {c: [draw.choice(turns) for _ in range(draw.randint(0, 6))] for c in range(-20, 280)}
    return made | {c: turns[:4] for c in range(1000, 1150)} | {2000: [turns[0]] * 400}


def result(trie):
    return sorted(tuple(-1 if x is None else x for x in r) for r in trie.collect())


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_the_plain_version(spark, conversations, partitions):
    rows = [(c, i if i else None, role or None, text or None, "clash") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
        got = result(prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", None)], SCHEMA), ids))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == plain(conversations)


def test_repeated_turns_and_empty_tables(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", None)] * 2, SCHEMA)
    assert result(prefix_trie(twice)) == plain({1: [("user", "a")] * 2})
    assert prefix_trie(twice.limit(0)).collect() == []
    assert result(prefix_trie(twice.limit(0), twice)) == plain({1: []})


def test_queue_returns_rows_from_memory_and_files():
    draw, queue = random.Random(2), SpillingQueue(5)
    rows = [((draw.randint(0, 9), b"x"), [i]) for i in range(200)]
    for key, row in rows:
        queue.push(key, row)
    for k in range(10):
        assert sorted(queue.take((k, b"x"))) == [row for key, row in rows if key[0] == k]
        assert list(queue.take((k, b"x"))) == []


def test_totals_are_the_same_when_the_queue_spills(monkeypatch):
    draw = random.Random(4)
    paths = sorted(b"".join(draw.choice([b"a", b"b", b"c"]) * 16 for _ in range(draw.randint(0, 7))) for _ in range(500))
    rows = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(paths), pa.array([[1] * (len(p) // 16) for p in paths])],
                                      ["conv_id", "path", "words"])
    nodes = pa.Table.from_batches(list(prefixtrie.shard_nodes([rows]))).sort_by([("depth", "descending"), ("place", "ascending")])
    results = []
    for held in (10_000, 3):
        monkeypatch.setattr(prefixtrie, "HELD_ROWS", held)
        done = pa.Table.from_batches(list(prefixtrie.pass_totals_up(nodes.to_batches(max_chunksize=50))))
        results.append(sorted(map(str, done.to_pylist())))
    assert results[0] == results[1]

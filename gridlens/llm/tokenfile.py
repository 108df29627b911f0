"""Token files: documents as token ids in compressed, checksummed blocks, in ascending id order."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.idcodec import decode_ids, encode_ids

BLOCK_IDS = 1 << 19
CACHED_WORDS = 1_000_000
CHUNK_BYTES = 1 << 23
WORDS_A_CALL = 500
# Letters, then closing punctuation. An apostrophe may belong to letters after it. A dotted capital I, and some
# Indic, Tibetan and Hebrew letters, end in a combining mark once normalized, which belongs to the punctuation.
CLOSED_WORD = r"^\pL*[^\PLİ\x{900}-\x{FFF}\x{FB1D}-\x{FB4F}][!-&(-/:-@\[-`{-~]+$"
LETTERS_BEFORE = r"^\pL+"
CLOSING = string.punctuation.replace("'", "")


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    It serves tokenizers that split at white space before they look for pieces, so
    that a text's ids are those of its words in turn, and that part letters from the
    punctuation after them. Words of letters only are encoded many at a time and told
    apart by the end-of-word pieces; all others one by one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = self.simple = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        normal, split, letters = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, string.ascii_lowercase
        self.lowers = normal is not None and normal.normalize_str(string.ascii_letters) == 2 * letters
        if self.lowers and split is not None and split.pre_tokenize_str(letters) == [(letters, (0, len(letters)))]:
            # Lower-case ASCII words reach the model as they are, so they need no other preparation.
            self.simple = Tokenizer(self.tokenizer.model)
            self.simple.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        rest = [w for w in words if not w.isalpha()]
        for tokenizer, plain in ((self.simple, [w for w in letters if w.isascii() and w.islower()]),
                                 (self.tokenizer, [w for w in letters if not (w.isascii() and w.islower())])):
            for i in range(0, len(plain), WORDS_A_CALL):
                group = plain[i: i + WORDS_A_CALL]
                ids = np.array(tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, "<u4")
                ends = np.flatnonzero(self.ends[ids]) + 1
                if len(ends) == len(group) and ends[-1] == len(ids):
                    raw, ends = ids.tobytes(), (4 * ends).tolist()
                    self.known.update(zip(group, [raw[a:b] for a, b in zip([0, *ends], ends)]))
                else:
                    rest += group
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _parts(self, words: pa.Array) -> pa.DictionaryArray:
        """Each word's letters, then each word's closing punctuation; other words stay whole, with an empty second part."""
        closed = pc.match_substring_regex(words, CLOSED_WORD)
        first = pc.if_else(closed, pc.ascii_rtrim(words, CLOSING), words)
        second = pc.replace_substring_regex(pc.if_else(closed, words, ""), LETTERS_BEFORE, "")
        if self.lowers:
            first = pc.if_else(pc.ascii_is_alpha(first), pc.ascii_lower(first), first)
        return pa.concat_arrays([first, second]).dictionary_encode()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and the number of ids of each text; null is an empty text."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary)
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in names if w not in self.known]
        if new and len(self.known) > CACHED_WORDS:
            self.known, new = {"": b""}, [w for w in names if w]
        self._learn(new)
        found = [self.known[w] for w in names]
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Both parts of every word of the texts in turn, as numbers of names.
        place = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        each = sizes[place]
        ends = np.concatenate(([0], np.cumsum(each)))
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], each) + np.arange(ends[-1])]
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)))
        return ids, np.diff(ends[2 * bounds])

    def __call__(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return self.encode_texts(pa.array([text], pa.binary()).cast(pa.string()))[0].tobytes()


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a worker process keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch``, each time until their texts reach ``CHUNK_BYTES``."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
    chunk = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(sizes)]
    for a, b in zip(bounds, bounds[1:]):
        yield batch.slice(a, b - a)


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Tokenize whole texts and write them to ``path`` in ascending order of ``id_col``.

    The folder holds Parquet files whose rows are blocks: the file part and number
    that order them, ids and lengths of their documents, and the coded token ids. A
    block ends with the document that brings it to ``BLOCK_IDS`` ids. ``end_id``
    follows every document; null and empty texts have no other id. Null document ids
    come first, repeated ones stay side by side; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            size = max(encode.size, end_id + 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([names], pa.list_(id_type)), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                 pa.array([encode_ids(ids, size)], pa.binary())], ["part", "number", "n_ids", "ids", "lengths", "data"])

        for batch in batches:
            id_type = batch.column(0).type
            for chunk in _chunks(batch):
                ids, sizes = encode.encode_texts(chunk.column(1))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.cumsum(sizes + 1)
                for name, a, b in zip(chunk.column(0), (ends - sizes - 1).tolist(), ends.tolist()):
                    names.append(name.as_py())
                    texts.append(ids[a:b])
                    held += b - a
                    if held >= BLOCK_IDS:
                        yield block()
                        names, texts, held, number = [], [], 0, number + 1
        if names:
            yield block()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"part int, number int, n_ids bigint, ids array<{kind}>, lengths array<bigint>, data binary")
     .write.option("compression", "none").parquet(path))


def read_token_blocks(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a token file: id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Every block is decoded and
    checked; a damaged one fails the read.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    # One row per file part: its number and its count of ids.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = dict(zip([p["part"] for p in parts], np.cumsum([0] + [p["n"] for p in parts]).tolist()))
    before = blocks.select("part", "number", "n_ids").withColumn("before", F.expr(
        "coalesce(sum(n_ids) over (partition by part order by number rows between unbounded preceding and 1 preceding), 0)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, names, lengths, data in zip(*batch.columns):
                ids = decode_ids(data.as_py()).astype("<u4")
                sizes = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(ends - sizes + start.as_py() + starts[part.as_py()]), pa.array(sizes),
                     pa.array(sums, pa.int64())], [id_col, "start", "n_tokens", "ids_crc32"])

    return (blocks.select("part", "number", "ids", "lengths", "data").join(before, ["part", "number"])
            .select("part", "before", "ids", "lengths", "data")
            .mapInArrow(run, f"`{id_col}` {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"))

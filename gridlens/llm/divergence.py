"""Source divergence audit: how far the word use of each source lies from the other sources of its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.staging import Staging

# One byte to one byte: A-Z become lower case, all other ASCII characters that are no letters become blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
PIECE = 1 << 22  # bytes of a text that are split at once
HELD_TERMS = 300_000  # different terms that a task holds before it passes its counts on
SCALE = 1_000_000_000


def term_counts(text: bytes) -> Counter:
    """Occurrences of every term of one text."""
    blanked, counts, start = text.translate(WORD_BYTES), Counter(), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + PIECE)
        end = len(blanked) if end < 0 else end
        counts.update(blanked[start:end].split())
        start = end
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language, source and term, added up over the documents of a task before they are shuffled."""
    found: dict[tuple, tuple[dict, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in found.items():
            n = len(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(times), pa.binary()),
                 pa.array(list(times.values()), pa.int64()), pa.array([documents[t] for t in times], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        found.clear()

    for batch in batches:
        groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for group, text in zip(groups, batch.column(2)):
            times, documents = found.setdefault(group, ({}, Counter()))
            counts = term_counts(text.as_py())
            documents.update(counts.keys())
            for term, n in counts.items():
                times[term] = times.get(term, 0) + n
            if len(counts) > HELD_TERMS:
                yield from passed_on()
        if sum(len(times) for times, _ in found.values()) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of a thousand million, as an exact whole number."""
    exact = [x.cast("decimal(20,0)") for x in (count + 2, total + 2 * terms)]
    return F.call_function("div", exact[0] * F.lit(SCALE), exact[1]) + 1


def _distance(p, q):
    """The term's part of the triangular discrimination between two sources, rounded down. Works on numpy arrays."""
    return (p - q) * (p - q) // (p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between all sources of a language, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        starts = np.concatenate([[0], np.cumsum(np.diff(batch.column(1).offsets.to_numpy()))])
        flat = batch.column(1).flatten().to_numpy()
        for lang in set(langs):
            rows = np.flatnonzero(langs == lang)
            n = starts[rows[0] + 1] - starts[rows[0]]
            shares = flat[starts[rows][:, None] + np.arange(n)]
            total = sums.setdefault(lang, np.zeros((n, n), np.int64))
            for i in range(n):
                total[i] += _distance(shares[:, i:i + 1], shares).sum(axis=0)
    for lang, total in sums.items():
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * total.size, pa.string()), pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
             pa.array(total.ravel())], ["lang", "i", "j", "value"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: the distance of every source from each other one, and its own terms.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower case; it
    counts if at least ``least_documents`` documents of the language have it. Each source
    and each whole language gives every such term a smoothed share. Part ``pair`` lists
    the other sources of the language by their distance, part ``term`` the ``top`` terms
    that the source uses more than its language does. Ranks start at one with the largest
    value; equal values go by item. Null texts, languages and sources count as empty; a
    source without terms is compared like any other, and repeated rows count each time.
    An empty table gives no rows. Other columns are ignored.

    Tasks count their own documents first, so a frequent term or a large source reaches
    the shuffle as one row per task. Memory grows with the square of a language's sources,
    as the result does.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang_col, "lang"), (source_col, "source"))],
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    staging = Staging(docs.sparkSession, "divergence")
    counts = texts.mapInArrow(_count_batches, "lang string, source string, term binary, n long, documents long")
    # Both aggregations use the one shuffle by language and term.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = staging.write(by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("sources"))
        .where(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "n", "sources"))

    in_source = kept.select("lang", F.explode("sources").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = staging.write(
        texts.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")]))

    own = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("source", "n")).join(
        groups, ["lang", "source"])
    own = own.select("lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                     _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")).where("p > q")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (own.select("lang", "source", F.lit("term").alias("part"), "item",
                        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    # One small row per language; a source is known by its place in the list.
    lists = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"),
                                       F.first("terms").alias("terms"))
    shares = F.transform("all", lambda s: _share(F.coalesce(F.element_at("sources", s["source"]), zero), s["total"], F.col("terms")))
    sums = (kept.join(lists, "lang").select("lang", shares.alias("shares"))
            .mapInArrow(_pair_sums, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    places = lists.select("lang", "all", F.posexplode("all").alias("i", "own")).select(
        "lang", "i", F.col("own.source").alias("source"), F.posexplode("all").alias("j", "other")).where("i != j")
    pairs = places.join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", zero).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)

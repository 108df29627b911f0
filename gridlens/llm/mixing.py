"""Temperature mixing: repeat small sources so that every block of the mixture has the target shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.staging import Staging
from gridlens.llm.textstats import GAP, WHITE

# Exponents tried at once; each pass over the source totals narrows the bracket by as much.
PROBES = 16
PASSES = 6


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def mixing_exponent(totals: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """Least exponent in [0, 1] whose mixture repeats no source over ``max_repeats`` times.

    Weights are token shares to the power of the exponent: 0 makes sources equal, 1
    leaves them as they are. With ``target_entropy`` (nats) the mixture must also not
    be more even than that. Both conditions hold from some exponent on, which is
    found by bisection with ``PROBES`` cuts a pass over ``totals(tokens)``.
    """
    whole = totals.where("tokens > 0").agg(F.sum("tokens").alias("t")).first()["t"]
    if not whole:
        return 1.0
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.lit(float(whole))).alias("s"))
    lo, hi = 0.0, 1.0
    for _ in range(PASSES):
        tried = [lo + (hi - lo) * i / PROBES for i in range(PROBES)]
        sums = [F.struct(F.max(F.pow("s", F.lit(a - 1))).alias("most"), F.min(F.pow("s", F.lit(a - 1))).alias("least"),
                         F.sum(F.pow("s", F.lit(a))).alias("z"), F.sum(F.pow("s", F.lit(a)) * F.log("s")).alias("sl"))
                for a in tried]
        row = shares.agg(*[x.alias(f"a{i}") for i, x in enumerate(sums)])
        entropy = [F.log(f"a{i}.z") - a * F.col(f"a{i}.sl") / F.col(f"a{i}.z") for i, a in enumerate(tried)]
        good = [(F.col(f"a{i}.most") / F.col(f"a{i}.least") <= max_repeats)
                & (F.lit(True) if target_entropy is None else entropy[i] <= target_entropy) for i in range(PROBES)]
        first = row.select(F.array_position(F.array(*good), True).alias("p")).first()["p"]
        lo, hi = (tried[first - 2] if first > 1 else lo, tried[first - 1]) if first else (tried[-1], hi)
        if lo == hi:
            break
    return hi


def _order(id_col: str, source_col: str, seed: int) -> Column:
    """Place of a document in its source's permutation."""
    return F.xxhash64(F.col(id_col), F.col(source_col), F.lit(seed))


class Mixture:
    """How often each document of a table appears when its sources are mixed.

    ``documents`` holds id, source, tokens, ``place`` (order within the source) and
    ``before`` (tokens of the source at earlier places); ``sources`` holds tokens,
    ``repeats`` (mixture tokens over own tokens, at least 1), ``whole`` full
    passes and ``cut``: documents up to that place appear once more.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, source_col: str, max_repeats: float,
                 target_entropy: float | None, seed: int, buckets: int = 1024):
        staging = Staging(docs.sparkSession, "mixing")
        self.id_col, self.source_col, self.seed = id_col, source_col, seed
        rows = staging.write(docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("tokens"),
            _order(id_col, source_col, seed).alias("place")).withColumn("bucket", F.shiftright("place", 54)))
        # Running sums go by source and stretch of the permutation, so that a large source is no single group.
        parts = staging.write(rows.groupBy("source", "bucket").agg(F.sum("tokens").alias("tokens")))
        totals = staging.write(parts.groupBy("source").agg(F.sum("tokens").alias("tokens")))
        self.exponent = mixing_exponent(totals, max_repeats, target_entropy)
        most = totals.agg(F.max("tokens").alias("m")).first()["m"] or 1
        ratio = F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1 - self.exponent))
        repeats = F.when(F.col("tokens") > 0, F.least(F.greatest(F.round(ratio, 9), F.lit(1.0)), F.lit(float(max_repeats))))
        totals = totals.withColumn("repeats", F.coalesce(repeats, F.lit(1.0))).withColumn("whole", F.floor("repeats"))
        earlier = parts.select("source", "bucket", F.expr(
            "coalesce(sum(tokens) over (partition by source order by bucket "
            "rows between unbounded preceding and 1 preceding), 0)").alias("base"))
        within = F.expr("coalesce(sum(tokens) over (partition by source, bucket order by place, id "
                        "rows between unbounded preceding and 1 preceding), 0)")
        rows = rows.withColumn("within", within)
        same = rows["source"].eqNullSafe(earlier["source"]) & (rows["bucket"] == earlier["bucket"])
        self.documents = staging.write(rows.join(earlier, same).select(
            rows["id"], rows["source"], rows["tokens"], "place", (F.col("base") + F.col("within")).alias("before")))
        d, t = self.documents, totals
        extra = (d.join(t.withColumnRenamed("tokens", "all_tokens"), d["source"].eqNullSafe(t["source"]))
                 .where("before < (repeats - whole) * all_tokens")
                 .groupBy(d["source"]).agg(F.max("place").alias("cut")))
        self.sources = staging.write(t.join(extra, t["source"].eqNullSafe(extra["source"]), "left")
                                     .select(t["source"], "tokens", "repeats", "whole", "cut"))

    def copies(self, place: Column) -> Column:
        """Number of times that a document at ``place`` appears; ``whole`` and ``cut`` are its source's."""
        return (F.col("whole") + F.coalesce(place <= F.col("cut"), F.lit(False)).cast("int")).cast("int")


def mixed_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float = 2.0, target_entropy: float | None = None, block_tokens: int = 1_000_000,
                seed: int = 17) -> DataFrame:
    """The mixture as rows of id, source, ``copy``, ``block`` and ``position``.

    The largest source appears once and the others more often, up to ``max_repeats``
    times, so no document is lost. Each source's documents are permuted and dealt
    evenly to blocks of about ``block_tokens`` words, which gives every block the
    target shares; ``position`` is a permutation within the block. Documents without
    a word appear as often as their place says. A null source is a source; a null id keeps its row; repeated rows
    are dealt one by one; other columns are ignored.
    """
    mix = Mixture(docs, id_col, text_col, source_col, max_repeats, target_entropy, seed)
    budget = mix.sources.agg(F.sum(F.col("tokens") * F.col("repeats")).alias("b")).first()["b"] or 0
    blocks = max(1, round(budget / block_tokens))
    d, t = mix.documents, mix.sources.withColumnRenamed("tokens", "all_tokens")
    dealt = (d.join(t, d["source"].eqNullSafe(t["source"]))
             .select("id", d["source"], "before", "all_tokens", "repeats", F.explode(
                 F.sequence(F.lit(0), mix.copies(F.col("place")) - 1)).alias("copy")))
    progress = (F.col("copy") + F.col("before") / F.greatest("all_tokens", F.lit(1))) / F.col("repeats")
    block = F.least(F.floor(progress * blocks), F.lit(blocks - 1)).cast("long")
    shuffled = "row_number() over (partition by block order by xxhash64(id, source, copy, block), id, copy)"
    return (dealt.withColumn("block", block).withColumn("position", F.expr(shuffled))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "copy", "block", "position"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    max_repeats: float = 2.0, target_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as it appears in the mixture; texts are not shuffled."""
    mix = Mixture(docs, id_col, text_col, source_col, max_repeats, target_entropy, seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source_col].alias("source"),
                       _order(id_col, source_col, seed).alias("place"))
    sources = mix.sources.select(F.col("source").alias("mixed"), "whole", "cut")
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("mixed")))
            .select("row", F.explode(F.sequence(F.lit(1), mix.copies(F.col("place"))))).select("row.*"))

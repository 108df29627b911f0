"""Quality rules: documents whose text statistics lie far from the robust centre of their language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.staging import Staging
from gridlens.llm.textstats import with_text_statistics

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Transformed statistics and the least standard deviation each is given. The floor keeps a
# statistic that is constant in a group (no symbols at all) from condemning the first exception.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(1 + n_symbols / n_words)": 0.05,
    "ln(1 + n_dup_lines)": 0.6,
    "n_repeat_words / n_words": 0.15,
}
D = len(FEATURES)
X = [f"x{i}" for i in range(D)]
PAIRS = [(i, j) for i in range(D) for j in range(i + 1)]
GROUP = ["lang", "source"]
# Share of a group that the minimum-covariance-determinant estimate rests on.
CORE = 0.75
# Weight, in documents, of the whole table's estimate in each group's.
PRIOR = 20.0


def _chi2_cdf(x: float, dof: int) -> float:
    """Chi-square distribution for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _chi2_quantile(tail: float, dof: int) -> float:
    lo, hi = 0.0, 1000.0
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if 1 - _chi2_cdf(mid, dof) > tail else (lo, mid)
    return hi


# A covariance taken from the innermost documents only is too small by this factor.
CONSISTENCY = CORE / _chi2_cdf(_chi2_quantile(1 - CORE, D), D + 2)


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor ``l``."""
    y: list[Column] = []
    for i in range(D):
        rest = F.col(X[i]) - F.col(f"m{i}")
        for j in range(i):
            rest -= F.col(f"l{i}{j}") * y[j]
        y.append(rest / F.col(f"l{i}{i}"))
    return sum((v * v for v in y[1:]), y[0] * y[0])


def _factor(estimates: DataFrame) -> DataFrame:
    """Replace the covariances ``c`` by their Cholesky factor, after raising variances by the floors."""
    floors = list(FEATURES.values())
    for i, j in PAIRS:
        value = F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0.0)
        for k in range(j):
            value -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        value = F.sqrt(F.greatest(value, F.lit(floors[i] ** 2 / 4))) if i == j else value / F.col(f"l{j}{j}")
        estimates = estimates.withColumn(f"l{i}{j}", value)
    return estimates.select(*GROUP, *[f"m{i}" for i in range(D)], *[f"l{i}{j}" for i, j in PAIRS])


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(
        F.count("*").cast("double").alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(X)],
        *[F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i, j in PAIRS])


def _shrunk(moments: DataFrame) -> DataFrame:
    """Mix each group's estimate with the mean estimate of all groups, which weighs as ``PRIOR`` documents."""
    names = [f"m{i}" for i in range(D)] + [f"c{i}{j}" for i, j in PAIRS]
    whole = moments.agg(*[(F.sum(F.col("n") * F.col(x)) / F.sum("n")).alias(x) for x in names]).first()
    return moments.select(*GROUP, *[((F.col("n") * F.col(x) + PRIOR * (whole[x] or 0.0)) / (F.col("n") + PRIOR)).alias(x)
                                    for x in names])


def _placed(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    return rows.join(estimates, GROUP).withColumn("d2", _distance())


def robust_estimates(rows: DataFrame, staging: Staging, steps: int = 4) -> DataFrame:
    """Centre and Cholesky factor of each group by concentration steps towards the least determinant.

    The start is the coordinate-wise median with quartile spreads. Every step
    takes the ``CORE`` share of a group nearest to its centre and re-estimates mean
    and covariance from it, which never raises the determinant. Groups are
    aggregated in parts before the shuffle, so a group may hold any share of the rows.
    """
    thirds = rows.groupBy(*GROUP).agg(F.count("*").cast("double").alias("n"), *[
        F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in X])
    start = thirds.select(*GROUP, "n", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(X)], *[
        (F.pow((F.col(X[i])[2] - F.col(X[i])[0]) / 1.35, F.lit(2)) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i, j in PAIRS])
    estimates = staging.write(_factor(_shrunk(staging.write(start))))
    for _ in range(steps):
        placed = _placed(rows, estimates)
        # Written, so that the planner knows how small it is and need not shuffle the documents to join it.
        reach = staging.write(placed.groupBy(*GROUP).agg(F.percentile_approx("d2", CORE, 1000).alias("reach")))
        core = staging.write(_moments(placed.join(reach, GROUP).where("d2 <= reach")))
        scaled = core.select(*GROUP, "n", *[f"m{i}" for i in range(D)],
                             *[(F.col(f"c{i}{j}") * CONSISTENCY).alias(f"c{i}{j}") for i, j in PAIRS])
        estimates = staging.write(_factor(_shrunk(staging.write(scaled))))
    return estimates


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", tail: float = 1e-4, min_words: int = 50,
                     max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: id, text statistics, ``base_failed``, ``kept`` and ``distance2``.

    A document fails the base rules if it has under ``min_words`` words, or if more
    than ``max_repeat_percent`` percent of them lie in repeated three-word windows.
    Of the others, those are kept whose squared Mahalanobis distance from the robust
    centre of their language and source stays under the chi-square value with the
    given ``tail``. Null languages and sources form groups of their own; null and
    empty texts have no word and fail. ``distance2`` is null where the base rules
    failed. Repeated rows are judged alike, each with a row of its own; other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "quality")
    words = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    stats = staging.write(with_text_statistics(words).select(
        "id", F.struct(F.col("lang").isNull(), F.coalesce("lang", F.lit(""))).alias("lang"),
        F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))).alias("source"), *STATISTICS))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = stats.withColumn("base_failed", failed)
    sound = rows.where("not base_failed").select("*", *[F.expr(e).alias(x) for e, x in zip(FEATURES, X)])
    placed = _placed(sound, robust_estimates(sound, staging))
    out = ["id", *STATISTICS, "base_failed"]
    judged = placed.select(*out, (F.col("d2") <= _chi2_quantile(tail, D)).alias("kept"), F.col("d2").alias("distance2"))
    rest = rows.where("base_failed").select(*out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance2"))
    return judged.unionByName(rest).withColumnRenamed("id", id_col)

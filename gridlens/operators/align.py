"""Range filters and time alignment of several series."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_range(df: DataFrame, time_col: str, start: datetime | None = None,
               stop: datetime | None = None) -> DataFrame:
    """Rows with start <= time <= stop (closed at both ends); either bound may be left out."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(time_col) <= F.lit(stop))
    return df.where(cond)


def last_n_days(df: DataFrame, time_col: str, as_of: datetime, n_days: int = 30) -> DataFrame:
    """Rows in [as_of - n days, as_of]."""
    return time_range(df, time_col, as_of - timedelta(days=n_days), as_of)


def align_series(frames: list[DataFrame], keys: list[str], time_col: str) -> DataFrame:
    """Full outer equi-join of several series on keys and exact time.

    Measure names that occur in more than one frame get the frame's position
    as a suffix (``_1``, ``_2``, ...) so nothing is silently overwritten.
    Repeated times multiply, as in any equi-join.
    """
    on = [*keys, time_col]
    counts: dict[str, int] = {}
    for f in frames:
        for c in f.columns:
            if c not in on:
                counts[c] = counts.get(c, 0) + 1
    renamed = [f.select(*on, *[F.col(c).alias(f"{c}_{i}" if counts[c] > 1 else c) for c in f.columns if c not in on])
               for i, f in enumerate(frames, start=1)]
    return reduce(lambda a, b: a.join(b, on, "full"), renamed)

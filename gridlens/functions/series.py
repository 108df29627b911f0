"""Ordered per-site series work, split into time chunks.

Windows partitioned by site alone put a whole site in one task, and one site
can hold a large share of all rows. Here every ordered computation runs per
(site, chunk), where a chunk is a fixed slice of time (one day by default);
small per-chunk summaries carry the values that cross chunk edges (the
previous row, the last and next non-null value, row-number offsets) from
neighbouring chunks. Results equal the whole-site window.

Most helpers window first and then summarise the windowed frame; those that look
for known values summarise the rows they are given. Either frame is already partitioned by (keys, chunk), so the summary needs no shuffle of
its own, and both uses of the frame read the same shuffle output. Only the
summaries (one row per site and chunk) move again.

The order within a site is (time, seq); the chunk is a non-decreasing
function of time, so ordering by (chunk, time, seq) is the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timefn import MICROS_PER_DAY, micros

CHUNK = "_chunk"
DEFAULT_CHUNK_MICROS = MICROS_PER_DAY


def with_chunk(df: DataFrame, time_col: str, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    return df.withColumn(CHUNK, F.floor(micros(time_col) / F.lit(chunk_micros)).cast("long"))


def in_chunks(df: DataFrame, keys: list[str], time_col: str, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Chunked and hash-partitioned by (keys, chunk); copies of a capture stay."""
    return with_chunk(df, time_col, chunk_micros).repartition(*keys, CHUNK)


def distinct_in_chunks(df: DataFrame, keys: list[str], time_col: str,
                       chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Chunked, de-duplicated on ``seq`` and hash-partitioned by (keys, chunk).

    Copies of a capture share its time and keys, hence its chunk, and lie side by
    side in site order: one shuffle and one sort serve the de-duplication and every
    window in that order, and no task holds its rows a second time to compare them.
    """
    c = in_chunks(df, keys, time_col, chunk_micros)
    capture = F.struct("seq")
    copy = F.lag(capture).over(chunk_window(keys, [F.col(time_col), F.col("seq")])).eqNullSafe(capture)
    return c.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def chunk_window(keys: list[str], order: list[Column]) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def _site_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(CHUNK)


def _earlier_chunks(keys: list[str]) -> Window:
    return _site_window(keys).rowsBetween(Window.unboundedPreceding, -1)


def _later_chunks(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)


def _with_carry(windowed: DataFrame, keys: list[str], summary: DataFrame) -> DataFrame:
    return windowed.join(summary, [*keys, CHUNK], "left")


def previous_values(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                    prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` (the previous row's value in site order) for each value.

    ``df`` must carry the chunk column. The first row of a chunk takes the
    last row of the nearest earlier chunk; the site's first row gets nulls and
    ``_has_prev`` false.
    """
    w = chunk_window(keys, order)
    windowed = df.withColumn("_first_in_chunk", F.row_number().over(w) == 1).withColumns(
        {f"_lag_{v}": F.lag(v).over(w) for v in values})
    summary = (windowed.groupBy(*keys, CHUNK).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
               .select(*keys, CHUNK, F.lag("_last").over(_site_window(keys)).alias("_carry")))
    out = _with_carry(windowed, keys, summary)
    cols = {f"{prefix}{v}": F.when(F.col("_first_in_chunk"), F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}"))
            for v in values}
    cols["_has_prev"] = ~F.col("_first_in_chunk") | F.col("_carry").isNotNull()
    return out.withColumns(cols).drop("_first_in_chunk", "_carry", *[f"_lag_{v}" for v in values])


def _point(at: Column, value: str) -> Column:
    """Where a value was known and what it was; null where it is null."""
    return F.when(F.col(value).isNotNull(), F.struct(at.alias("x"), F.col(value).alias("v")))


def _known_order(value: str, order: list[Column]) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(*order))


def previous_known(df: DataFrame, keys: list[str], order: list[Column], at: str, values: list[str],
                   prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: its last non-null value before the row, as ``v``, with that row's ``at`` as ``x``.

    ``df`` must carry the chunk column. The values of a row stay side by side, however many there are.
    """
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    lasts = df.groupBy(*keys, CHUNK).agg(
        *[F.max_by(_point(F.col(at), v), _known_order(v, order)).alias(f"_last_{v}") for v in values])
    summary = lasts.select(*keys, CHUNK, *[F.last(f"_last_{v}", ignorenulls=True).over(_earlier_chunks(keys)).alias(f"_carry_{v}")
                                           for v in values])
    windowed = df.withColumns({f"{prefix}{v}": F.last(_point(F.col(at), v), ignorenulls=True).over(w) for v in values})
    out = _with_carry(windowed, keys, summary)
    return out.withColumns({f"{prefix}{v}": F.coalesce(f"{prefix}{v}", f"_carry_{v}") for v in values}).drop(
        *[f"_carry_{v}" for v in values])


def global_row_numbers(df: DataFrame, keys: list[str], order: list[Column],
                       name: str = "_rn", total: str | None = None) -> DataFrame:
    """Number rows 1..n per site in order, across chunks; optionally add the site total n."""
    windowed = df.withColumn("_local_rn", F.row_number().over(chunk_window(keys, order)))
    counts = windowed.groupBy(*keys, CHUNK).agg(F.max("_local_rn").alias("_n"))
    summary = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(_earlier_chunks(keys)), F.lit(0)).alias("_offset"),
                            *([F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []))
    out = _with_carry(windowed, keys, summary)
    return out.withColumn(name, F.col("_local_rn") + F.col("_offset")).drop("_local_rn", "_offset")


def running_totals(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str]) -> DataFrame:
    """Inclusive running sums per site in order, across chunks: {value column: output name}."""
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    windowed = df.withColumns({f"_local_{out}": F.sum(v).over(w) for v, out in values.items()})
    sums = windowed.groupBy(*keys, CHUNK).agg(*[F.sum(v).alias(f"_s_{out}") for v, out in values.items()])
    summary = sums.select(*keys, CHUNK, *[F.coalesce(F.sum(f"_s_{out}").over(_earlier_chunks(keys)),
                                                     F.lit(0).cast(sums.schema[f"_s_{out}"].dataType)).alias(f"_base_{out}")
                                          for out in values.values()])
    out_df = _with_carry(windowed, keys, summary)
    return out_df.withColumns({out: F.col(f"_local_{out}") + F.col(f"_base_{out}") for out in values.values()}).drop(
        *[f"_local_{out}" for out in values.values()], *[f"_base_{out}" for out in values.values()])


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Running sum of ``value`` per site in order (inclusive), across chunks."""
    return running_totals(df, keys, order, {value: name})


def running_max_before(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Maximum of ``value`` over all earlier rows of the site in order (exclusive), across chunks."""
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    windowed = df.withColumn("_local", F.max(value).over(w))
    maxes = windowed.groupBy(*keys, CHUNK).agg(F.max(value).alias("_m"))
    summary = maxes.select(*keys, CHUNK, F.max("_m").over(_earlier_chunks(keys)).alias("_base"))
    out = _with_carry(windowed, keys, summary)
    return out.withColumn(name, F.greatest("_local", "_base")).drop("_local", "_base")


def fill_linear(df: DataFrame, keys: list[str], order: list[Column], axis: str | None, values: list[str],
                leading: str = "null", trailing: str = "last", across_chunks: bool = True) -> DataFrame:
    """Fill nulls of each value linearly along ``axis`` between non-null neighbours.

    ``leading``: ``"null"`` keeps nulls before the first non-null value,
    ``"first"`` copies that value back. ``trailing``: ``"last"`` copies the last
    non-null value forward, ``"null"`` keeps nulls. Neighbours are searched
    across chunks of the same site when ``across_chunks`` is true, else only
    within (keys, chunk). ``axis`` must be numeric and non-decreasing in order;
    without one, a row's place in the order is its axis.
    """
    w = chunk_window(keys, order)
    by_place = axis is None
    if by_place:
        axis = "_place"
        df = df.withColumn(axis, F.row_number().over(w))
    up = w.rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys, CHUNK).orderBy(*[o.desc() for o in order]).rowsBetween(
        Window.unboundedPreceding, 0)
    x = F.col(axis).cast("double")

    # Only a null needs its neighbours. Rows enter the second sort without those of their known values.
    def neighbours(window: Window) -> dict[str, Column]:
        return {v: F.when(F.col(v).isNull(), F.last(_point(x, v), ignorenulls=True).over(window)) for v in values}

    out = df.withColumns({f"_b_{v}": c for v, c in neighbours(up).items()})
    out = out.withColumns({f"_a_{v}": c for v, c in neighbours(down).items()})
    if across_chunks:
        summary = df.groupBy(*keys, CHUNK).agg(*[
            pick(_point(x, v), _known_order(v, order)).alias(f"{name}_{v}")
            for v in values for pick, name in ((F.max_by, "_cl"), (F.min_by, "_cf"))], F.max(axis).alias("_end"))
        # Places count from each chunk's first row: carried ones move to the site's count and back.
        before = F.coalesce(F.sum("_end").over(_earlier_chunks(keys)), F.lit(0)) if by_place else F.lit(0)
        summary = summary.withColumn("_before", before)

        def moved(point: Column, by: Column) -> Column:
            return F.when(point.isNotNull(), F.struct((point["x"] + by).alias("x"), point["v"].alias("v"))) if by_place else point

        summary = summary.withColumns({f"{n}_{v}": moved(F.col(f"{n}_{v}"), F.col("_before")) for v in values for n in ("_cl", "_cf")})
        summary = summary.select(*keys, CHUNK, *[
            c for v in values for c in (
                moved(F.last(f"_cl_{v}", ignorenulls=True).over(_earlier_chunks(keys)), -F.col("_before")).alias(f"_in_{v}"),
                moved(F.last(f"_cf_{v}", ignorenulls=True).over(_later_chunks(keys)), -F.col("_before")).alias(f"_out_{v}"))])
        out = _with_carry(out, keys, summary).withColumns(
            {**{f"_b_{v}": F.coalesce(f"_b_{v}", f"_in_{v}") for v in values},
             **{f"_a_{v}": F.coalesce(f"_a_{v}", f"_out_{v}") for v in values}})
    filled = {}
    for v in values:
        b, a = F.col(f"_b_{v}"), F.col(f"_a_{v}")
        span = a["x"] - b["x"]
        inner = F.when(span == 0, b["v"]).otherwise(b["v"] + (a["v"] - b["v"]) * (x - b["x"]) / span)
        value = (F.when(F.col(v).isNotNull(), F.col(v))
                 .when(b.isNotNull() & a.isNotNull(), inner))
        if trailing == "last":
            value = value.when(b.isNotNull(), b["v"])
        if leading == "first":
            value = value.when(a.isNotNull(), a["v"])
        filled[v] = value
    drop = [f"_{p}_{v}" for v in values for p in ("b", "a")]
    if across_chunks:
        drop += [f"_{p}_{v}" for v in values for p in ("in", "out")]
    if by_place:
        drop.append(axis)
    return out.withColumns(filled).drop(*drop)


def fill_backward(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """Replace each null by the next non-null value of the site in order, across chunks."""
    down = Window.partitionBy(*keys, CHUNK).orderBy(*[o.desc() for o in order]).rowsBetween(
        Window.unboundedPreceding, 0)
    windowed = df.withColumns({f"_next_{v}": F.last(v, ignorenulls=True).over(down) for v in values})
    firsts = windowed.groupBy(*keys, CHUNK).agg(
        *[F.min_by(f"_next_{v}", F.struct(*order)).alias(f"_f_{v}") for v in values])
    summary = firsts.select(*keys, CHUNK, *[F.last(f"_f_{v}", ignorenulls=True).over(_later_chunks(keys)).alias(f"_n_{v}")
                                           for v in values])
    out = _with_carry(windowed, keys, summary)
    out = out.withColumns({v: F.coalesce(f"_next_{v}", f"_n_{v}") for v in values})
    return out.drop(*[f"_n_{v}" for v in values], *[f"_next_{v}" for v in values])

"""Per-site ordered series: edges, steps, drops, gaps, thinning, smoothing, filling.

All ordered work runs in (site, chunk) partitions with carries between
chunks (see :mod:`gridlens.functions.series`), never in one partition per
site. Rows that share ``seq`` count once.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import series as S
from gridlens.functions.timefn import (BLOCK_MINUTES, BLOCK_ORIGIN, LOCAL_TZ, MICROS_PER_MINUTE,
                                       MICROS_PER_SECOND, block_index, epoch_micros, local_date, micros,
                                       seconds_between)
from gridlens.sources.tables import METER_COLUMNS, METER_COUNTERS, METER_MEASURES, pv_time

SITE = ["site_id"]


def by_time() -> list[Column]:
    """Site order of meter readings: device time, then arrival."""
    return [F.col("device_time"), F.col("seq")]


def edge_readings(meter: DataFrame) -> DataFrame:
    """Whole first and last reading per site; in both directions the first-stored row wins a tie."""
    row = F.struct(*METER_COLUMNS)
    agg = meter.groupBy("site_id").agg(
        F.min_by(row, F.struct("device_time", "seq")).alias("first"),
        F.max_by(row, F.struct("device_time", (-F.col("seq")).alias("neg_seq"))).alias("last"))
    edges = F.explode(F.array(F.struct(F.lit("first").alias("edge"), F.col("first").alias("r")),
                              F.struct(F.lit("last").alias("edge"), F.col("last").alias("r"))))
    return agg.select(edges.alias("e")).select(
        F.col("e.r.site_id").alias("site_id"), "e.edge",
        *[F.col(f"e.r.{c}").alias(c) for c in METER_COLUMNS if c != "site_id"])


def counter_steps(meter: DataFrame) -> DataFrame:
    """Increment of each meter counter since the site's previous reading (first reading omitted)."""
    d = S.distinct_in_chunks(meter, SITE, "device_time")
    p = S.previous_values(d, SITE, by_time(), METER_COUNTERS)
    return p.where("_has_prev").select(
        "seq", "site_id", "device_time", *[(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in METER_COUNTERS])


def counter_drops(meter: DataFrame, pv: DataFrame) -> DataFrame:
    """Readings where a cumulative counter falls below its previous non-null value."""
    def drops(df: DataFrame, time: Column, counters: list[str]) -> DataFrame:
        # A copy never lies below the reading it repeats, so copies need no removal.
        rows = S.in_chunks(df.select("site_id", "seq", time.alias("time"), *counters), SITE, "time")
        p = S.previous_known(rows, SITE, [F.col("time"), F.col("seq")], "time", counters)
        fell = {c: F.col(c) < F.col(f"prev_{c}.v") for c in counters}
        found = F.array(*[F.when(fell[c], F.struct(
            F.lit(c).alias("counter"), F.col(f"prev_{c}.x").alias("previous_time"), F.col(f"prev_{c}.v").alias("previous_value"),
            F.col(c).alias("value"))) for c in counters])
        return p.where(reduce(or_, fell.values())).select("site_id", "time", "seq", F.explode(F.array_compact(found)).alias("d")).select(
            "site_id", "d.counter", "time", "seq", "d.previous_time", "d.previous_value", "d.value")

    return drops(meter, F.col("device_time"), METER_COUNTERS).unionByName(drops(pv, pv_time(), ["total_elec_delivered"]))


def polling_gaps(meter: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Pairs of consecutive readings of a site further apart than ``gap_seconds``."""
    d = S.distinct_in_chunks(meter.select("site_id", "seq", "device_time"), SITE, "device_time")
    p = S.previous_values(d, SITE, by_time(), ["device_time"])
    secs = seconds_between("device_time", "prev_device_time")
    return p.where(F.col("_has_prev") & (secs > gap_seconds)).select(
        "site_id", F.col("prev_device_time").alias("gap_start"), F.col("device_time").alias("gap_end"),
        secs.alias("seconds"))


def decimate(meter: DataFrame, n: int = 5) -> DataFrame:
    """Every n-th reading per site, counted from the newest (newest is kept)."""
    d = S.distinct_in_chunks(meter, SITE, "device_time")
    r = S.global_row_numbers(d, SITE, by_time(), "_rn", total="_total")
    from_newest = F.col("_total") - F.col("_rn") + 1
    return r.where((from_newest - 1) % n == 0).select(*METER_COLUMNS)


def interpolate_rows(meter: DataFrame) -> DataFrame:
    """Fill measure gaps linearly by row position; trailing gaps take the last value."""
    d = S.distinct_in_chunks(meter, SITE, "device_time")
    f = S.fill_linear(d, SITE, by_time(), None, METER_MEASURES, leading="null", trailing="last")
    return f.select(*METER_COLUMNS)


def rolling_mean(meter: DataFrame, n: int = 10, columns: tuple[str, ...] = ("actual_elec_used", "actual_elec_returned"),
                 rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Trailing mean over the last ``n`` readings, defined only for n non-null values.

    Rows without a defined mean take the next defined mean of the site. The
    site's rows are re-chunked by row number; each chunk also receives the
    n - 1 rows before it, so every window is complete inside one chunk.
    """
    cols = list(columns)
    size = max(rows_per_chunk, n)
    d = S.distinct_in_chunks(meter.select("site_id", "seq", "device_time", *cols), SITE, "device_time")
    r = S.global_row_numbers(d, SITE, by_time(), "_rn").drop(S.CHUNK)
    home = F.floor((F.col("_rn") - 1) / size)
    spill = F.floor((F.col("_rn") - 1 + (n - 1)) / size)
    r = r.withColumn("_homes", F.when(spill > home, F.array(home, spill)).otherwise(F.array(home)))
    # A row also sent to the next chunk is context there: it feeds windows but is not output.
    r = (r.select("*", F.explode("_homes").alias(S.CHUNK)).withColumn("_context", F.col(S.CHUNK) != home)
         .repartition("site_id", S.CHUNK))
    w = Window.partitionBy("site_id", S.CHUNK).orderBy("_rn").rowsBetween(-(n - 1), 0)
    means = {c: F.when((F.count(F.lit(1)).over(w) == n) & (F.count(c).over(w) == n), F.avg(c).over(w)) for c in cols}
    m = r.withColumns(means).where(~F.col("_context")).drop("_homes", "_context")
    m = m.withColumn(S.CHUNK, F.floor((F.col("_rn") - 1) / size).cast("long"))
    b = S.fill_backward(m, SITE, [F.col("_rn")], cols)
    return b.select("seq", "site_id", "device_time", *cols)


def resample_mean(meter: DataFrame, step_seconds: int = 60, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean per site and fixed bin, on a dense grid of bins within each local day."""
    step = step_seconds * MICROS_PER_SECOND
    keyed = meter.withColumns({"_day": local_date("device_time", tz),
                               "_bin": F.floor(micros("device_time") / F.lit(step)).cast("long")})
    d = keyed.dropDuplicates(["site_id", "_day", "_bin", "seq"])
    agg = d.groupBy("site_id", "_day", "_bin").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in METER_MEASURES])
    span = agg.groupBy("site_id", "_day").agg(F.min("_bin").alias("_lo"), F.max("_bin").alias("_hi"))
    grid = span.select("site_id", "_day", F.explode(F.sequence("_lo", "_hi")).alias("_bin"))
    out = grid.join(agg, ["site_id", "_day", "_bin"], "left")
    return out.select("site_id", F.timestamp_micros(F.col("_bin") * F.lit(step)).alias("bin_start"),
                      F.coalesce("n_rows", F.lit(0)).alias("n_rows"), *METER_MEASURES)


def align_on_time(meter: DataFrame, pv: DataFrame) -> DataFrame:
    """Meter and PV rows joined on site and exact time; each side keeps its latest-stored row per time."""
    m = meter.groupBy("site_id", F.col("device_time").alias("time")).agg(F.max("seq").alias("meter_seq"))
    p = pv.groupBy("site_id", pv_time().alias("time")).agg(F.max("seq").alias("pv_seq"))
    return m.join(p, ["site_id", "time"], "full")


def trim_to_span(meter: DataFrame, pv: DataFrame) -> DataFrame:
    """Aligned times strictly inside each site's meter span."""
    span = meter.groupBy("site_id").agg(F.min("device_time").alias("_lo"), F.max("device_time").alias("_hi"))
    a = align_on_time(meter, pv).join(span, "site_id")
    return a.where((F.col("time") > F.col("_lo")) & (F.col("time") < F.col("_hi"))).select(
        "site_id", "time", "meter_seq", "pv_seq")


def late_arrivals(meter: DataFrame, origin: datetime = BLOCK_ORIGIN, minutes: int = BLOCK_MINUTES,
                  tz: str = LOCAL_TZ, seq_chunk: int = 1 << 20) -> DataFrame:
    """Rows stored after a later block of the same site had arrived, per site and local day.

    A row is late when an earlier-stored row of its site has a device time at
    or after the end of the row's half-open block. The running maximum runs in
    arrival order, chunked by ranges of ``seq``.
    """
    d = (meter.select("site_id", "seq", "device_time")
         .withColumn(S.CHUNK, F.floor(F.col("seq") / seq_chunk).cast("long"))
         .repartition("site_id", S.CHUNK).dropDuplicates(["site_id", S.CHUNK, "seq"]))
    d = d.withColumn("_us", micros("device_time"))
    r = S.running_max_before(d, SITE, [F.col("seq")], "_us", "_seen")
    block_end = (block_index("device_time", origin, minutes) + 1) * F.lit(minutes * MICROS_PER_MINUTE) + F.lit(
        epoch_micros(origin))
    late = F.coalesce(F.col("_seen") >= block_end, F.lit(False))
    return r.groupBy("site_id", local_date("device_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(late.cast("long")).alias("late_rows"))


# Stands for "no reading" among reading times in microseconds.
NOBODY = -(1 << 63)
_RESPONSE = "site_id long, _seg long, before long, after long, first long, last long, before_seq long, after_seq long"
_BORROWED = "site_id long, _seg long, seq long, _us long"


def _keep_greedily(kept: list[int], time: int, resolution: int) -> bool:
    """Add ``time`` to the sorted ``kept`` times unless one of them lies within the resolution."""
    i = bisect.bisect_left(kept, time - resolution)
    if i < len(kept) and kept[i] <= time + resolution:
        return False
    kept.insert(i, time)
    return True


def _segment_response(resolution: int):
    """How a segment answers its neighbours: one row per pair of readings they may have kept near its edges.

    ``before`` and ``after`` are the neighbours' kept readings, ``first`` and ``last`` the segment's own kept
    readings within reach of them. Only readings linked to an edge by steps within the resolution matter.
    """
    def respond(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        site, seg = key
        # Of readings at one time only the first to arrive can be kept.
        rows = rows.groupby(["_from", "_us"], as_index=False)["seq"].min()
        arrival = dict(zip(rows["_us"].tolist(), rows["seq"].tolist()))
        own, left, right = (np.sort(rows["_us"][x].to_numpy()) for x in
                            (rows["_from"] == seg, rows["_from"] < seg, rows["_from"] > seg))
        if not len(own):
            return pd.DataFrame(columns=[c.split()[0] for c in _RESPONSE.split(", ")])
        reach_left = left[-1] + resolution if len(left) else NOBODY
        reach_right = right[0] - resolution if len(right) else -NOBODY
        gaps = np.flatnonzero(np.diff(own) > resolution)
        linked = np.concatenate([own[:gaps[0] + 1], own[gaps[-1] + 1:]]) if len(gaps) else own
        linked = sorted(linked.tolist(), key=arrival.get)

        def felt(time: int) -> int:
            """A reading beyond an edge has no effect if all readings within its reach arrived before it."""
            near = own[np.searchsorted(own, time - resolution): np.searchsorted(own, time + resolution, "right")]
            return time if any(arrival[t] > arrival[time] for t in near.tolist()) else NOBODY

        answers, found = {}, []
        befores = {t: felt(t) for t in left[left >= own[0] - resolution].tolist()} | {NOBODY: NOBODY}
        afters = {t: felt(t) for t in right[right <= own[-1] + resolution].tolist()} | {NOBODY: NOBODY}
        for before, after in product(befores, afters):
            given = befores[before], afters[after]
            if given not in answers:
                kept: list[int] = []
                for time in sorted([*linked, *(t for t in given if t != NOBODY)], key=arrival.get):
                    _keep_greedily(kept, time, resolution)
                mine = [t for t in kept if own[0] <= t <= own[-1]]
                answers[given] = (mine[0] if mine and mine[0] <= reach_left else NOBODY,
                                  mine[-1] if mine and mine[-1] >= reach_right else NOBODY)
            found.append((site, seg, before, after, *answers[given], arrival.get(before), arrival.get(after)))
        return pd.DataFrame(found, columns=[c.split()[0] for c in _RESPONSE.split(", ")])
    return respond


def _settle_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """The readings that each segment of one site really meets beyond its edges, from all segments' responses.

    A state is the pair of kept readings left and right of an edge. Walking forward, a state stays
    if the segments on both sides agree on it; the last edge has one state, and the way back from it is the answer.
    """
    states, steps = {(NOBODY, NOBODY)}, []
    for seg, table in rows.groupby("_seg", sort=True):
        step = {(last, after): (before, first) for before, after, first, last in
                zip(*(table[c].tolist() for c in ("before", "after", "first", "last"))) if (before, first) in states}
        arrival = dict(zip(table["before"], table["before_seq"])) | dict(zip(table["after"], table["after_seq"]))
        steps.append((seg, step, arrival))
        states = set(step)
    state, found = (NOBODY, NOBODY), []
    for seg, step, arrival in reversed(steps):
        after, state = state[1], step[state]
        found += [(rows["site_id"].iloc[0], seg, int(arrival[t]), t) for t in (state[0], after) if t != NOBODY]
    return pd.DataFrame(found, columns=["site_id", "_seg", "seq", "_us"])


def _kept_readings(resolution: int):
    """Keep or drop readings that come sorted by (site, segment, seq); borrowed ones take part but are not returned."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept = None, []
        for batch in batches:
            flags = []
            for site, seg, time, borrowed in zip(*(batch.column(c).to_pylist() for c in ("site_id", "_seg", "_us", "_borrowed"))):
                if (site, seg) != current:
                    current, kept = (site, seg), []
                flags.append(_keep_greedily(kept, time, resolution) and not borrowed)
            yield batch.filter(pa.array(flags, pa.bool_())).select(METER_COLUMNS)
    return fold


def dedup_tolerance(meter: DataFrame, resolution_seconds: float = 5.0, segment_seconds: int = 86_400) -> DataFrame:
    """Greedy de-duplication in arrival order within a time resolution (inclusive).

    A reading is dropped when an already kept reading of its site lies within
    the resolution. Each site's readings are cut into time segments wider than
    the resolution, so a segment depends on at most one kept reading beyond each
    edge. Where readings on both sides of an edge are that close, the segments
    first work out, in parallel, their answer to every reading that a neighbour may
    keep there; one pass over these answers per site settles all edges. Then all
    segments are decided in parallel. The work takes the same three steps for any
    history, and the result is that of one loop over the site's readings: the greedy
    rule has a single solution, and segments that agree on their edges form it.
    Copies of a reading count once; readings without a device time are left out.
    """
    res = int(round(resolution_seconds * MICROS_PER_SECOND))
    width = max(int(segment_seconds) * MICROS_PER_SECOND, res + 1)
    d = meter.select(*METER_COLUMNS, micros("device_time").alias("_us")).where("_us is not null")
    d = d.withColumn("_seg", F.floor(F.col("_us") / F.lit(width)).cast("long"))
    start, own = F.col("_seg") * F.lit(width), F.col("_seg")
    near = F.array_compact(F.array(own, F.when(F.col("_us") < start + F.lit(res), own - 1),
                                   F.when(F.col("_us") + F.lit(res) >= start + F.lit(width), own + 1)))
    seen = d.select("site_id", "seq", "_us", own.alias("_from"), F.explode(near).alias("_seg"))
    # Edges with readings on both sides that lie within the resolution of each other.
    edge, left = F.greatest("_from", "_seg").alias("edge"), F.col("_from") < F.col("_seg")
    close = seen.where("_from <> _seg").groupBy("site_id", edge).agg(
        F.max(F.when(left, F.col("_us"))).alias("lo"), F.min(F.when(~left, F.col("_us"))).alias("hi")).where(
        F.col("hi") - F.col("lo") <= res)
    joined = close.select("site_id", F.explode(F.array(F.col("edge") - 1, F.col("edge"))).alias("_seg")).distinct()
    responses = seen.join(joined, ["site_id", "_seg"], "left_semi").groupBy("site_id", "_seg").applyInPandas(
        _segment_response(res), _RESPONSE)
    borrowed = responses.groupBy("site_id").applyInPandas(_settle_edges, _BORROWED)
    rows = d.withColumn("_borrowed", F.lit(False)).unionByName(borrowed.withColumn("_borrowed", F.lit(True)), True)
    ordered = rows.repartition("site_id", "_seg").sortWithinPartitions("site_id", "_seg", "seq")
    return ordered.mapInArrow(_kept_readings(res), meter.select(*METER_COLUMNS).schema)


def reduce_polls(meter: DataFrame, mode: str = "mean") -> DataFrame:
    """Reduce each poll (a site's rows sharing ``system_time``) to all, first, last or mean."""
    d = meter.dropDuplicates(["site_id", "system_time", "seq"])
    keys = ["site_id", "system_time"]
    if mode == "all":
        return d.select(*METER_COLUMNS)
    if mode in ("first", "last"):
        pick = F.min_by if mode == "first" else F.max_by
        row = F.struct(*[c for c in METER_COLUMNS if c not in keys])
        return d.groupBy(*keys).agg(pick(row, "seq").alias("r")).select(*keys, "r.*").select(*METER_COLUMNS)
    if mode != "mean":
        raise ValueError(f"unknown poll reduction {mode!r}")
    # Mean device time as an exact floor division of summed offsets from the poll time.
    total_off = F.sum(micros("device_time") - micros("system_time"))
    agg = d.groupBy(*keys).agg(total_off.alias("_off"), F.count(F.lit(1)).alias("n_rows"),
                               *[F.avg(c).alias(c) for c in METER_MEASURES])
    mean_off = F.expr("(_off - pmod(_off, n_rows)) div n_rows")
    return agg.select("site_id", "system_time",
                      F.timestamp_micros(micros("system_time") + mean_off).alias("device_time"),
                      "n_rows", *METER_MEASURES)

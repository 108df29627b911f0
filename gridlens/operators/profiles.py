"""Daily graphs: meter and PV aligned on time, gaps filled, turned into power series.

A site-day is the day slice of :func:`gridlens.functions.timefn.day_slices`
(or the plain local date for the legacy smoothed profile). Filling runs per
(site, day) in hourly chunks with carries between chunks, so a busy site-day
never has to fit in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import series as S
from gridlens.functions.timefn import (DAY_LEAD_MINUTES, LOCAL_TZ, MICROS_PER_HOUR, MICROS_PER_SECOND, day_slices,
                                       local_date, micros)
from gridlens.operators.measures import GAS_KWH_PER_M3, power_balance, select_measures
from gridlens.sources.tables import pv_time

GRAPH_METER = ["actual_elec_used", "actual_elec_returned", "elec_used_t1", "elec_used_t2", "elec_returned_t1",
               "elec_returned_t2"]
GRAPH_PV = ["actual_elec_delivered", "total_elec_delivered"]
POWER = ["from_PV", "from_grid", "to_grid", "to_consumers"]
DAY_KEYS = ["site_id", "day"]


def latest_per_time(df: DataFrame, time: Column, columns: list[str]) -> DataFrame:
    """One row per site and time: the last stored (largest seq)."""
    return (df.groupBy("site_id", time.alias("time"))
            .agg(F.max_by(F.struct(*columns), "seq").alias("_r")).select("site_id", "time", "_r.*"))


def aligned(meter: DataFrame, pv: DataFrame) -> DataFrame:
    """Meter and PV rows full-outer-joined on site and exact time."""
    m = latest_per_time(meter, F.col("device_time"), GRAPH_METER)
    p = latest_per_time(pv, pv_time(), GRAPH_PV)
    return m.join(p, ["site_id", "time"], "full")


def _fill_day(df: DataFrame, values: list[str]) -> DataFrame:
    """Linear fill in time within each site-day, constant before the first and after the last value."""
    c = S.with_chunk(df.withColumn("_us", micros("time")), "time", MICROS_PER_HOUR)
    return S.fill_linear(c, DAY_KEYS, [F.col("time")], "_us", values, leading="first", trailing="last")


def day_graph(meter: DataFrame, pv: DataFrame, lead_minutes: int = DAY_LEAD_MINUTES, tz: str = LOCAL_TZ) -> DataFrame:
    """PV, grid and consumer power per site, day slice and aligned time."""
    a = aligned(meter, pv).withColumn("day", F.explode(day_slices("time", lead_minutes, tz)))
    used = GRAPH_METER + GRAPH_PV
    f = _fill_day(a, used).na.drop(subset=used)
    b = power_balance(f)
    return b.select("site_id", "day", "time", "from_PV", "from_PV_cum", "from_grid", "to_grid", "to_consumers",
                    "from_grid_cum", "to_grid_cum")


def gas_graph(meter: DataFrame, lead_minutes: int = DAY_LEAD_MINUTES, tz: str = LOCAL_TZ) -> DataFrame:
    """Gas power (kW) between consecutive filled gas readings of each site-day."""
    g = latest_per_time(meter, F.col("device_time"), ["gas_used"])
    g = g.withColumn("day", F.explode(day_slices("time", lead_minutes, tz)))
    f = _fill_day(g, ["gas_used"]).na.drop(subset=["gas_used"])
    p = S.previous_values(f, DAY_KEYS, [F.col("time")], ["gas_used", "_us"])
    hours = (F.col("_us") - F.col("prev__us")) / F.lit(float(MICROS_PER_HOUR))
    rate = (F.col("gas_used") - F.col("prev_gas_used")) * F.lit(GAS_KWH_PER_M3) / hours
    return p.where("_has_prev").select("site_id", "day", "time", rate.alias("gas_kw"))


def report_series(graph: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Long form of the day graph: one labelled kW value per site, day, time and series."""
    last = graph.groupBy(*DAY_KEYS).agg(F.max("time").alias("last_update"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in POWER]))
    long = graph.select(*DAY_KEYS, "time", pairs.alias("p")).select(*DAY_KEYS, "time", "p.label", "p.value")
    return long.join(last, DAY_KEYS).select(
        *DAY_KEYS, "time", "label", F.lit("kW").alias("unit"), "value", "last_update",
        F.date_format(F.from_utc_timestamp("time", tz), "HH:mm").alias("time_text"),
        F.format_string("%.2f", F.round("value", 2)).alias("value_text"))


def smoothed_profile(meter: DataFrame, pv: DataFrame, bins: int = 10, step_seconds: int = 60,
                     downsample: int = 5, tz: str = LOCAL_TZ) -> DataFrame:
    """Legacy smoothed daily profile per site and local date.

    Aligns meter and PV on exact time, keeps times strictly inside the
    site-day's meter span, fills gaps by row position, back-fills the start,
    resamples to ``step_seconds`` means on a dense grid, derives power
    balance, smooths with a trailing mean of ``bins`` bins (back-filled) and
    keeps every ``downsample``-th bin counted from the newest.
    """
    used = GRAPH_METER + GRAPH_PV
    a = aligned(meter, pv).withColumn("day", local_date("time", tz))
    span = (meter.groupBy("site_id", local_date("device_time", tz).alias("day"))
            .agg(F.min("device_time").alias("_lo"), F.max("device_time").alias("_hi")))
    a = a.join(span, DAY_KEYS).where((F.col("time") > F.col("_lo")) & (F.col("time") < F.col("_hi")))
    a = S.with_chunk(select_measures(a, [*DAY_KEYS, "time"], used), "time", MICROS_PER_HOUR)
    r = S.global_row_numbers(a, DAY_KEYS, [F.col("time")], "_rn")
    f = S.fill_linear(r, DAY_KEYS, [F.col("time")], "_rn", used, leading="null", trailing="last")
    f = S.fill_backward(f, DAY_KEYS, [F.col("time")], used)
    step = step_seconds * MICROS_PER_SECOND
    binned = f.withColumn("_bin", F.floor(micros("time") / F.lit(step)).cast("long"))
    means = binned.groupBy(*DAY_KEYS, "_bin").agg(*[F.avg(c).alias(c) for c in used])
    bounds = means.groupBy(*DAY_KEYS).agg(F.min("_bin").alias("_lo"), F.max("_bin").alias("_hi"))
    grid = bounds.select(*DAY_KEYS, F.explode(F.sequence("_lo", "_hi")).alias("_bin"))
    dense = grid.join(means, [*DAY_KEYS, "_bin"], "left").withColumn(
        "time", F.timestamp_micros(F.col("_bin") * F.lit(step)))
    bal = power_balance(dense)
    w = Window.partitionBy(*DAY_KEYS).orderBy("_bin")
    trailing = w.rowsBetween(-(bins - 1), 0)
    smooth = {c: F.when((F.count(F.lit(1)).over(trailing) == bins) & (F.count(c).over(trailing) == bins),
                        F.avg(c).over(trailing)) for c in POWER}
    s = bal.withColumns(smooth)
    ahead = Window.partitionBy(*DAY_KEYS).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumns({c: F.last(c, ignorenulls=True).over(ahead) for c in POWER})
    s = s.withColumn("_from_newest", F.row_number().over(Window.partitionBy(*DAY_KEYS).orderBy(F.col("_bin").desc())))
    return s.where((F.col("_from_newest") - 1) % downsample == 0).select(*DAY_KEYS, "time", *POWER)

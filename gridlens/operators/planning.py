"""Hourly energy per site, what a battery would save, and which hours to charge the car in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import series as S
from gridlens.functions.timefn import LOCAL_TZ, MICROS_PER_HOUR, local_date, local_midnight, micros
from gridlens.operators.control import DEFAULTS
from gridlens.sources.tables import pv_time

METER_COUNTERS = ["elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2"]
PV_COUNTER = "total_elec_delivered"


def counter_points(readings: DataFrame, time: Column, counters: list[str]) -> DataFrame:
    """``(site_id, counter, time, value)`` of every non-null counter value; of readings at one time the last stored counts."""
    one = readings.groupBy("site_id", time.alias("time")).agg(F.max_by(F.struct(*counters), "seq").alias("r"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"r.{c}").alias("value")) for c in counters]))
    return one.select("site_id", "time", pairs.alias("p")).select("site_id", "p.counter", "time", "p.value").where("value is not null")


def hourly_rises(points: DataFrame) -> DataFrame:
    """``(site_id, hour, counter, energy)``: each rise spread evenly over the time since the value before; a drop adds nothing."""
    keys = ["site_id", "counter"]
    steps = S.previous_values(S.with_chunk(points, "time"), keys, [F.col("time")], ["time", "value"]).where("_has_prev")
    a, b = micros("prev_time"), micros("time")
    # A value read on the hour belongs to the hour that ends there.
    hours = F.sequence(F.floor(a / MICROS_PER_HOUR), F.floor((b - 1) / MICROS_PER_HOUR))
    spread = steps.select(*keys, a.alias("a"), b.alias("b"), F.greatest(F.col("value") - F.col("prev_value"), F.lit(0.0)).alias("rise"),
                          F.explode(hours).alias("h"))
    inside = F.least("b", (F.col("h") + 1) * MICROS_PER_HOUR) - F.greatest("a", F.col("h") * MICROS_PER_HOUR)
    return spread.groupBy("site_id", F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour"), "counter").agg(
        F.sum(F.col("rise") * inside / (F.col("b") - F.col("a"))).alias("energy"))


def energy_by_hour(meter: DataFrame, pv: DataFrame) -> DataFrame:
    """Import, export, solar yield and consumption (kWh) per site and hour from irregular counter readings.

    Gaps are bridged evenly and a replaced meter starts anew. A value is null where one
    of its counters has no reading before or after; sites without an inverter yield 0.
    """
    points = counter_points(meter, F.col("device_time"), METER_COUNTERS).unionByName(counter_points(pv, pv_time(), [PV_COUNTER]))
    wide = hourly_rises(points).groupBy("site_id", "hour").agg(
        *[F.max(F.when(F.col("counter") == c, F.col("energy"))).alias(c) for c in [*METER_COUNTERS, PV_COUNTER]])
    inverters = pv.select("site_id", F.lit(True).alias("has_pv")).distinct()
    out = wide.join(inverters, "site_id", "left").select(
        "site_id", "hour", (F.col("elec_used_t1") + F.col("elec_used_t2")).alias("import_kwh"),
        (F.col("elec_returned_t1") + F.col("elec_returned_t2")).alias("export_kwh"),
        F.when(F.col("has_pv"), F.col(PV_COUNTER) / 1000).otherwise(0.0).alias("pv_kwh"))
    return out.withColumn("used_kwh", F.col("import_kwh") + F.col("pv_kwh") - F.col("export_kwh"))


def latest_hours(energy: DataFrame) -> DataFrame:
    """One row per site and hour of an hourly energy table: the last stored."""
    return energy.groupBy("site_id", "hour").agg(F.max_by(F.struct("pv_wh", "used_wh"), "seq").alias("r")).select("site_id", "hour", "r.*")


def battery_savings(energy: DataFrame, prices: DataFrame, capacities: list[float]) -> DataFrame:
    """Grid energy and savings per site with a lossless battery of each capacity (kWh), empty at first.

    Surplus of an hour charges it until it is full, a shortfall drains it. Hours without
    yield or consumption are skipped. A site's hours pass through one task in order, all
    capacities side by side; only their totals are held.
    """
    hours = latest_hours(energy).where("pv_wh is not null and used_wh is not null").select(
        "site_id", "hour", ((F.col("pv_wh") - F.col("used_wh")) / 1000).alias("surplus"))
    size = np.array(capacities, float)
    names = ["site_id", "capacity_kwh", "import_kwh", "export_kwh", "shifted_kwh", "import_before", "export_before"]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site = None

        def result() -> pa.RecordBatch:
            columns = [np.full(len(size), site), size, drawn - shifted, fed - stored, shifted, np.full(len(size), drawn), np.full(len(size), fed)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        for batch in batches:
            for now, surplus in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != site:
                    if site is not None:
                        yield result()
                    site, level, drawn, fed = now, np.zeros(len(size)), 0.0, 0.0
                    stored, shifted = np.zeros(len(size)), np.zeros(len(size))
                if surplus > 0:
                    fed += surplus
                    taken = np.minimum(surplus, size - level)
                    stored += taken
                    level += taken
                else:
                    drawn -= surplus
                    given = np.minimum(-surplus, level)
                    shifted += given
                    level -= given
        if site is not None:
            yield result()

    totals = hours.repartition("site_id").sortWithinPartitions("site_id", "hour").select("site_id", "surplus").mapInArrow(
        replay, "site_id long, " + ", ".join(f"{n} double" for n in names[1:]))
    buy, sell = (F.coalesce(c, F.lit(0.0)) for c in ("price_import", "price_export"))
    saved = (F.col("import_before") - F.col("import_kwh")) * buy + (F.col("export_before") - F.col("export_kwh")) * sell
    return totals.join(prices, "site_id", "left").select(*names[:5], saved.alias("savings"))


def charge_schedule(energy: DataFrame, forecasts: DataFrame, sites: DataFrame, first_day: str, tz: str = LOCAL_TZ,
                    yield_days: int = 45, use_days: int = 28) -> DataFrame:
    """Expected surplus (Wh) and whether to charge the car, per site and hour of each local day from ``first_day`` on.

    A day is planned at its local midnight from the last forecast issued before. The solar yield
    is the forecast irradiance times what the site made of it at the same hour of the last
    ``yield_days`` days, the consumption its mean at that hour of the last ``use_days`` days. Where
    these are missing, all earlier hours of the site count. Sites without a complete hour
    before ``first_day`` are left out.
    """
    day = local_date("hour", tz)
    issued = (forecasts.where(F.col("issued_at") < local_midnight(day, tz)).groupBy("site_id", "hour")
              .agg(F.max_by("irradiance", F.when(F.col("irradiance").isNotNull(), F.struct("issued_at", "seq"))).alias("sun"))
              .withColumn("planned", F.lit(True)))
    rows = latest_hours(energy).join(issued, ["site_id", "hour"], "full").withColumns({
        "day": day, "clock": F.hour(F.from_utc_timestamp("hour", tz)), "_d": F.unix_date(day)})
    same_clock = Window.partitionBy("site_id", "clock").orderBy("_d")
    all_hours = Window.partitionBy("site_id").orderBy("_d").rangeBetween(Window.unboundedPreceding, -1)
    lately = same_clock.rangeBetween(-yield_days, -1)
    known = F.col("pv_wh").isNotNull() & F.col("sun").isNotNull()

    def gain(w) -> Column:
        square = F.sum(F.when(known, F.col("sun") * F.col("sun"))).over(w)
        return F.when(square > 0, F.sum(F.when(known, F.col("pv_wh") * F.col("sun"))).over(w) / square)

    complete = F.col("pv_wh").isNotNull() & F.col("used_wh").isNotNull()
    rows = rows.withColumns({
        "yield": F.coalesce(F.coalesce(gain(lately), gain(all_hours)) * F.col("sun"), F.avg("pv_wh").over(lately), F.avg("pv_wh").over(all_hours)),
        "use": F.coalesce(F.avg("used_wh").over(same_clock.rangeBetween(-use_days, -1)), F.avg("used_wh").over(all_hours)),
        "_start": F.min(F.when(complete, F.col("day"))).over(Window.partitionBy("site_id"))})
    first = F.lit(first_day).cast("date")
    limits = sites.select("site_id", "upper_w")
    plan = rows.where(F.col("planned") & (F.col("day") >= first) & (F.col("_start") < first)).join(limits, "site_id", "left")
    surplus = F.col("yield") - F.col("use")
    return plan.select("site_id", "day", "hour", surplus.alias("surplus_wh"),
                       (surplus > F.coalesce("upper_w", F.lit(DEFAULTS["upper_w"]))).alias("charge"))


def wrong_hours(plan: DataFrame, energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Planned hours with known energy, those in which charging was right, and the wrong ones as a share of these."""
    real = plan.join(latest_hours(energy).where("pv_wh is not null and used_wh is not null"), ["site_id", "hour"]).join(
        sites.select("site_id", "upper_w"), "site_id", "left")
    right = F.col("pv_wh") - F.col("used_wh") > F.coalesce("upper_w", F.lit(DEFAULTS["upper_w"]))
    return real.agg(F.count("*").alias("hours"), F.count_if(right).alias("right_hours"), F.count_if(F.col("charge") != right).alias("wrong_hours")
                    ).withColumn("wrong_share", F.try_divide("wrong_hours", "right_hours"))

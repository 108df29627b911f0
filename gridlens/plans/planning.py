"""Planning jobs: hourly energy, battery sizes and the car's charging hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import planning as P
from gridlens.plans.common import tables
from gridlens.session import new_work_dir


def energy_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly import, export, solar yield and consumption per site, from the counters of both devices."""
    return P.energy_by_hour(*tables(spark, base_dir, "meter_readings", "pv_readings"))


def battery_sizing(spark: SparkSession, base_dir: str, capacities: tuple[float, ...] = tuple(range(1, 11))) -> DataFrame:
    """What batteries of several sizes (kWh) would have saved each site."""
    energy, sites = tables(spark, base_dir, "hourly_energy", "sites")
    return P.battery_savings(energy, sites.select("site_id", "price_import", "price_export"), list(capacities))


def charge_schedule(spark: SparkSession, base_dir: str, first_day: str = "2024-08-01", report_path: str | None = None) -> DataFrame:
    """The hours in which each site's car is to charge, each day planned from what was known at its midnight.

    The share of wrong hours is written as a small table to ``report_path``, or beside the plan in the work folder.
    """
    energy, forecasts, sites = tables(spark, base_dir, "hourly_energy", "hourly_forecasts", "sites")
    work = new_work_dir(spark, "charge-schedule")
    P.charge_schedule(energy, forecasts, sites, first_day).write.parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    P.wrong_hours(plan, energy, sites).write.mode("overwrite").parquet(report_path or f"{work}/report")
    return plan


ENERGY_BY_HOUR_SQL = """
WITH m AS (
  SELECT site_id, device_time AS t, arg_max({'a': elec_used_t1, 'b': elec_used_t2, 'c': elec_returned_t1, 'd': elec_returned_t2}, seq) AS r
  FROM meter_readings GROUP BY ALL
), p AS (
  SELECT site_id, coalesce(device_time, system_response_time) AS t, arg_max({'e': total_elec_delivered}, seq) AS r FROM pv_readings GROUP BY ALL
), points AS (
  SELECT site_id, t, unnest(['a', 'b', 'c', 'd']) AS k, unnest([r.a, r.b, r.c, r.d]) AS v FROM m
  UNION ALL SELECT site_id, t, 'e', r.e FROM p
), steps AS (
  SELECT site_id, k, epoch_us(t) AS b, lag(epoch_us(t)) OVER w AS a, greatest(v - lag(v) OVER w, 0) AS rise
  FROM points WHERE v IS NOT NULL WINDOW w AS (PARTITION BY site_id, k ORDER BY t)
), spread AS (
  SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM steps WHERE a IS NOT NULL
), energy AS (
  SELECT site_id, h, k, sum(rise * (least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / (b - a)) AS e FROM spread GROUP BY ALL
), wide AS (
  SELECT site_id, make_timestamptz(h * 3600000000) AS hour, sum(e) FILTER (k = 'a') + sum(e) FILTER (k = 'b') AS import_kwh,
    sum(e) FILTER (k = 'c') + sum(e) FILTER (k = 'd') AS export_kwh,
    CASE WHEN site_id IN (SELECT site_id FROM pv_readings) THEN sum(e) FILTER (k = 'e') / 1000 ELSE 0 END AS pv_kwh
  FROM energy GROUP BY site_id, h
)
SELECT *, import_kwh + pv_kwh - export_kwh AS used_kwh FROM wide
"""

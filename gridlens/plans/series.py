"""Series jobs: edges, steps, drops, gaps, thinning, filling, smoothing, resampling, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import sequences as Q
from gridlens.plans.common import tables
from gridlens.sources.tables import METER_COUNTERS, METER_MEASURES


def edge_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole first and last meter reading per site."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.edge_readings(meter)


def counter_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-reading increments of the meter counters."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.counter_steps(meter.select("seq", "site_id", "device_time", *METER_COUNTERS))


def counter_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops in cumulative meter and inverter counters."""
    meter, pv = tables(spark, base_dir, "meter_readings", "pv_readings")
    return Q.counter_drops(meter, pv)


def polling_gaps(spark: SparkSession, base_dir: str, gap_seconds: float = 3600.0) -> DataFrame:
    """Meter link outages longer than ``gap_seconds``."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.polling_gaps(meter, gap_seconds)


def decimate(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Every n-th meter reading per site, counted from the newest."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.decimate(meter, n)


def interpolate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter measures filled linearly by row position."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.interpolate_rows(meter)


def rolling_mean(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Trailing mean of the power gauges over the last n readings."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.rolling_mean(meter, n)


def resample_mean(spark: SparkSession, base_dir: str, step_seconds: int = 60) -> DataFrame:
    """One-minute means on a dense grid per site and local day."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.resample_mean(meter, step_seconds)


def trim_to_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter and PV aligned on time, kept strictly inside each site's meter span."""
    meter, pv = tables(spark, base_dir, "meter_readings", "pv_readings")
    return Q.trim_to_span(meter, pv)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter rows stored after a later block had arrived, per site and local day."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.late_arrivals(meter)


def dedup_tolerance(spark: SparkSession, base_dir: str, resolution_seconds: float = 5.0) -> DataFrame:
    """Meter readings de-duplicated greedily within a time resolution."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.dedup_tolerance(meter, resolution_seconds)


def reduce_polls(spark: SparkSession, base_dir: str, mode: str = "mean") -> DataFrame:
    """One row per meter poll."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return Q.reduce_polls(meter, mode)


_M = METER_MEASURES
_ALL = "seq, site_id, device_time, system_time, " + ", ".join(_M)
_W = "WINDOW w AS (PARTITION BY site_id ORDER BY device_time, seq)"

# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
EDGE_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings),
f AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY device_time, seq) AS rf,
             row_number() OVER (PARTITION BY site_id ORDER BY device_time DESC, seq) AS rl FROM d)
SELECT site_id, 'first' AS edge, {_ALL.replace('site_id, ', '')} FROM f WHERE rf = 1
UNION ALL
SELECT site_id, 'last' AS edge, {_ALL.replace('site_id, ', '')} FROM f WHERE rl = 1
"""

COUNTER_STEPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings),
x AS (SELECT seq, site_id, device_time, row_number() OVER w AS rn,
  {", ".join(f"{c} - lag({c}) OVER w AS {c}" for c in METER_COUNTERS)}
  FROM d {_W})
SELECT * EXCLUDE (rn) FROM x WHERE rn > 1
"""

COUNTER_DROPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings), p AS (SELECT DISTINCT * FROM pv_readings),
l AS (
  {" UNION ALL ".join(f"SELECT site_id, seq, device_time AS t, '{c}' AS counter, {c} AS v FROM d WHERE {c} IS NOT NULL" for c in METER_COUNTERS)}
  UNION ALL SELECT site_id, seq, coalesce(device_time, system_response_time), 'total_elec_delivered',
    total_elec_delivered FROM p WHERE total_elec_delivered IS NOT NULL
), x AS (SELECT *, lag(t) OVER w AS pt, lag(v) OVER w AS pv FROM l
         WINDOW w AS (PARTITION BY site_id, counter ORDER BY t, seq))
SELECT site_id, counter, t AS time, seq, pt AS previous_time, pv AS previous_value, v AS value FROM x WHERE v < pv
"""

POLLING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT site_id, seq, device_time FROM meter_readings),
x AS (SELECT site_id, lag(device_time) OVER w AS gap_start, device_time AS gap_end FROM d {_W})
SELECT site_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS seconds
FROM x WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 3600
"""

DECIMATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM meter_readings),
x AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY device_time DESC, seq DESC) AS rn FROM d)
SELECT * EXCLUDE (rn) FROM x WHERE (rn - 1) % 5 = 0
"""


def _fill_sql(m: str) -> str:
    up = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = "(w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    bx = f"last_value(CASE WHEN {m} IS NOT NULL THEN rn END IGNORE NULLS) OVER {up}"
    bv = f"last_value({m} IGNORE NULLS) OVER {up}"
    ax = f"first_value(CASE WHEN {m} IS NOT NULL THEN rn END IGNORE NULLS) OVER {down}"
    av = f"first_value({m} IGNORE NULLS) OVER {down}"
    return (f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {bx} IS NOT NULL AND {ax} IS NOT NULL "
            f"THEN {bv} + ({av} - {bv}) * (rn - {bx}) / ({ax} - {bx}) WHEN {bx} IS NOT NULL THEN {bv} END AS {m}")


INTERPOLATE_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY device_time, seq) AS DOUBLE) AS rn FROM d)
SELECT seq, site_id, device_time, system_time, {", ".join(_fill_sql(m) for m in _M)}
FROM r WINDOW w AS (PARTITION BY site_id ORDER BY device_time, seq)
"""

ROLLING_MEAN_SQL = """
WITH d AS (SELECT DISTINCT site_id, seq, device_time, actual_elec_used AS u, actual_elec_returned AS r FROM meter_readings),
x AS (SELECT *, CASE WHEN count(*) OVER w = 10 AND count(u) OVER w = 10 THEN avg(u) OVER w END AS mu,
                CASE WHEN count(*) OVER w = 10 AND count(r) OVER w = 10 THEN avg(r) OVER w END AS mr
      FROM d WINDOW w AS (PARTITION BY site_id ORDER BY device_time, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT seq, site_id, device_time, first_value(mu IGNORE NULLS) OVER v AS actual_elec_used,
       first_value(mr IGNORE NULLS) OVER v AS actual_elec_returned
FROM x WINDOW v AS (PARTITION BY site_id ORDER BY device_time, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

RESAMPLE_MEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings),
k AS (SELECT *, (device_time AT TIME ZONE 'Europe/Amsterdam')::DATE AS day, epoch_us(device_time) // 60000000 AS bin FROM d),
a AS (SELECT site_id, day, bin, count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in _M)} FROM k GROUP BY ALL),
s AS (SELECT site_id, day, min(bin) AS lo, max(bin) AS hi FROM a GROUP BY ALL),
g AS (SELECT site_id, day, unnest(range(lo, hi + 1)) AS bin FROM s)
SELECT g.site_id, make_timestamp(g.bin * 60000000) AS bin_start, coalesce(n_rows, 0) AS n_rows, {", ".join(_M)}
FROM g LEFT JOIN a USING (site_id, day, bin)
"""

TRIM_TO_SPAN_SQL = """
WITH m AS (SELECT site_id, device_time AS t, max(seq) AS meter_seq FROM meter_readings GROUP BY ALL),
p AS (SELECT site_id, coalesce(device_time, system_response_time) AS t, max(seq) AS pv_seq FROM pv_readings GROUP BY ALL),
s AS (SELECT site_id, min(device_time) AS lo, max(device_time) AS hi FROM meter_readings GROUP BY ALL)
SELECT site_id, t AS time, meter_seq, pv_seq FROM m FULL JOIN p USING (site_id, t) JOIN s USING (site_id)
WHERE t > lo AND t < hi
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT site_id, seq, device_time FROM meter_readings),
x AS (SELECT *, max(epoch_us(device_time)) OVER (PARTITION BY site_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
  (floor((epoch_us(device_time) - 1704063600000000) / 600000000) + 1) * 600000000 + 1704063600000000 AS bend FROM d)
SELECT site_id, (device_time AT TIME ZONE 'Europe/Amsterdam')::DATE AS day, count(*) AS n_rows,
       sum(CASE WHEN seen >= bend THEN 1 ELSE 0 END) AS late_rows
FROM x GROUP BY ALL
"""

REDUCE_POLLS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_readings)
SELECT site_id, system_time,
  make_timestamp(epoch_us(system_time) + floor(sum(epoch_us(device_time) - epoch_us(system_time)) / count(*))::BIGINT) AS device_time,
  count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in _M)}
FROM d GROUP BY site_id, system_time
"""

"""Graph jobs: day power graph, gas graph, long report table, legacy smoothed profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import profiles as P
from gridlens.plans.common import tables


def day_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily PV, grid and consumer power graph per site."""
    meter, pv = tables(spark, base_dir, "meter_readings", "pv_readings")
    return P.day_graph(meter, pv)


def gas_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gas power graph per site."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return P.gas_graph(meter.select("site_id", "seq", "device_time", "gas_used"))


def report_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day graph as a long, labelled report table."""
    return P.report_series(day_graph(spark, base_dir))


def smoothed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy smoothed, resampled and thinned daily profile."""
    meter, pv = tables(spark, base_dir, "meter_readings", "pv_readings")
    return P.smoothed_profile(meter, pv)


_SLICES = """
  unnest([(t AT TIME ZONE 'Europe/Amsterdam')::DATE - 1, (t AT TIME ZONE 'Europe/Amsterdam')::DATE,
          (t AT TIME ZONE 'Europe/Amsterdam')::DATE + 1]) AS day"""
_IN_SLICE = """t >= timezone('Europe/Amsterdam', day::TIMESTAMP) - INTERVAL 2 MINUTE
  AND t <= timezone('Europe/Amsterdam', day::TIMESTAMP) - INTERVAL 2 MINUTE + INTERVAL 24 HOUR"""


def _fill(m: str) -> str:
    up = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = "(w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    bx = f"last_value(CASE WHEN {m} IS NOT NULL THEN x END IGNORE NULLS) OVER {up}"
    bv = f"last_value({m} IGNORE NULLS) OVER {up}"
    ax = f"first_value(CASE WHEN {m} IS NOT NULL THEN x END IGNORE NULLS) OVER {down}"
    av = f"first_value({m} IGNORE NULLS) OVER {down}"
    return (f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {bx} IS NOT NULL AND {ax} IS NOT NULL THEN "
            f"CASE WHEN {ax} = {bx} THEN {bv} ELSE {bv} + ({av} - {bv}) * (x - {bx}) / ({ax} - {bx}) END "
            f"WHEN {bx} IS NOT NULL THEN {bv} WHEN {ax} IS NOT NULL THEN {av} END AS {m}")


_USED = P.GRAPH_METER + P.GRAPH_PV

# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
DAY_GRAPH_SQL = f"""
WITH m AS (SELECT site_id, device_time AS t, {", ".join(f"arg_max_null({c}, seq) AS {c}" for c in P.GRAPH_METER)}
           FROM meter_readings GROUP BY ALL),
p AS (SELECT site_id, coalesce(device_time, system_response_time) AS t,
             {", ".join(f"arg_max_null({c}, seq) AS {c}" for c in P.GRAPH_PV)} FROM pv_readings GROUP BY ALL),
a AS (SELECT * FROM m FULL JOIN p USING (site_id, t)),
s AS (SELECT *, {_SLICES} FROM a),
d AS (SELECT *, CAST(epoch_us(t) AS DOUBLE) AS x FROM s WHERE {_IN_SLICE}),
f AS (SELECT site_id, day, t, {", ".join(_fill(c) for c in _USED)} FROM d
      WINDOW w AS (PARTITION BY site_id, day ORDER BY t))
SELECT site_id, day, t AS time, actual_elec_delivered / 1000 AS from_PV, total_elec_delivered / 1000 AS from_PV_cum,
  actual_elec_used AS from_grid, actual_elec_returned AS to_grid,
  actual_elec_delivered / 1000 + actual_elec_used - actual_elec_returned AS to_consumers,
  elec_used_t1 + elec_used_t2 AS from_grid_cum, elec_returned_t1 + elec_returned_t2 AS to_grid_cum
FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _USED)}
"""

GAS_GRAPH_SQL = f"""
WITH m AS (SELECT site_id, device_time AS t, arg_max_null(gas_used, seq) AS gas_used FROM meter_readings GROUP BY ALL),
s AS (SELECT *, {_SLICES} FROM m),
d AS (SELECT *, CAST(epoch_us(t) AS DOUBLE) AS x FROM s WHERE {_IN_SLICE}),
f AS (SELECT site_id, day, t, x, {_fill("gas_used")} FROM d WINDOW w AS (PARTITION BY site_id, day ORDER BY t)),
g AS (SELECT *, lag(gas_used) OVER v AS pg, lag(x) OVER v AS px FROM f WHERE gas_used IS NOT NULL
      WINDOW v AS (PARTITION BY site_id, day ORDER BY t))
SELECT site_id, day, t AS time, (gas_used - pg) * 11.6 / ((x - px) / 3600000000.0) AS gas_kw FROM g WHERE px IS NOT NULL
"""

REPORT_SERIES_SQL = f"""
WITH g AS ({DAY_GRAPH_SQL}),
l AS (SELECT site_id, day, time, unnest(['from_PV', 'from_grid', 'to_grid', 'to_consumers']) AS label,
             unnest([from_PV, from_grid, to_grid, to_consumers]) AS value FROM g)
SELECT site_id, day, time, label, 'kW' AS unit, value, max(time) OVER (PARTITION BY site_id, day) AS last_update,
  strftime(time AT TIME ZONE 'Europe/Amsterdam', '%H:%M') AS time_text,
  printf('%.2f', round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 12)), 2)) AS value_text
FROM l
"""

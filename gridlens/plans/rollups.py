"""Roll-up jobs: block means and deltas, budgeted backfill, coverage, year histories.

Each roll-up reads what its target table already holds, appends only new
blocks and returns them. The ``new_*`` functions compute these blocks without
writing anything.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import series as S
from gridlens.functions.timefn import BLOCK_MINUTES, BLOCK_ORIGIN, MICROS_PER_DAY, epoch_micros, last_block_before
from gridlens.operators import rollup as R
from gridlens.operators.measures import GAS_KWH_PER_M3, HISTORY_GAS_KWH_PER_M3, period_energy, scale_measures
from gridlens.plans.common import DEFAULT_AS_OF, tables
from gridlens.session import new_work_dir
from gridlens.sources.tables import METER_MEASURES, PV_MEASURES, pv_time


def _meter(spark: SparkSession, base_dir: str) -> DataFrame:
    (meter,) = tables(spark, base_dir, "meter_readings")
    return meter


def _pv(spark: SparkSession, base_dir: str) -> DataFrame:
    (pv,) = tables(spark, base_dir, "pv_readings")
    return pv.withColumn("reading_time", pv_time())


def block_schema(measures: list[str]) -> T.StructType:
    ts = T.TimestampType()
    return T.StructType([T.StructField("site_id", T.LongType()), T.StructField("block_start", ts),
                         T.StructField("block_end", ts), T.StructField("time", ts),
                         *[T.StructField(m, T.DoubleType()) for m in measures]])


def read_target(spark: SparkSession, path: str | None, measures: list[str]) -> DataFrame:
    """A roll-up target table, or an empty one when ``path`` holds nothing yet."""
    schema = block_schema(measures)
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as exc:  # a target that was never written is empty
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return spark.createDataFrame([], schema)


def new_meter_means(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      target_path: str | None = None) -> DataFrame:
    """Ten-minute block means of the meter measures that the target lacks."""
    target = read_target(spark, target_path, METER_MEASURES) if target_path else None
    return R.block_means(_meter(spark, base_dir), target, METER_MEASURES, "device_time", as_of)


def new_pv_means(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   target_path: str | None = None) -> DataFrame:
    """Ten-minute block means of the PV measures that the target lacks."""
    target = read_target(spark, target_path, PV_MEASURES) if target_path else None
    return R.block_means(_pv(spark, base_dir), target, PV_MEASURES, "reading_time", as_of)


def new_meter_deltas(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        target_path: str | None = None) -> DataFrame:
    """Ten-minute block deltas of the meter measures that the target lacks."""
    target = read_target(spark, target_path, METER_MEASURES) if target_path else None
    return R.block_deltas(_meter(spark, base_dir), target, METER_MEASURES, "device_time", as_of)


def new_pv_deltas(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     target_path: str | None = None) -> DataFrame:
    """Ten-minute block deltas of the PV measures that the target lacks."""
    target = read_target(spark, target_path, PV_MEASURES) if target_path else None
    return R.block_deltas(_pv(spark, base_dir), target, PV_MEASURES, "reading_time", as_of)


def new_meter_backfill(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, budget: int = 10,
                    target_path: str | None = None) -> DataFrame:
    """One budgeted backfill run of meter block means, newest blocks first."""
    target = read_target(spark, target_path, METER_MEASURES) if target_path else None
    return R.backfill_means(_meter(spark, base_dir), target, METER_MEASURES, "device_time", as_of, budget)


def block_coverage(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   target_path: str | None = None) -> DataFrame:
    """Status of every meter grid block: faulty, closed or todo."""
    target = read_target(spark, target_path, METER_MEASURES) if target_path else None
    return R.block_coverage(_meter(spark, base_dir).select("site_id", "seq", "device_time"), target,
                            "device_time", as_of)


ROLLUPS = {
    "meter_compression": (new_meter_means, METER_MEASURES),
    "pv_compression": (new_pv_means, PV_MEASURES),
    "meter_summarization": (new_meter_deltas, METER_MEASURES),
    "pv_summarization": (new_pv_deltas, PV_MEASURES),
    "rollup_backfill": (new_meter_backfill, METER_MEASURES),
}


def _run(spark: SparkSession, base_dir: str, kind: str, target_path: str | None, as_of: datetime, **params) -> DataFrame:
    """Append the blocks the target lacks and return them; without a path the run starts a new target."""
    target_path = target_path or new_work_dir(spark, kind)
    job, _ = ROLLUPS[kind]
    return R.append_new_blocks(job(spark, base_dir, as_of=as_of, target_path=target_path, **params), target_path)


def roll_up_into(spark: SparkSession, base_dir: str, kind: str, target_path: str,
                 as_of: datetime = DEFAULT_AS_OF, **params) -> int:
    """Append the blocks the target lacks; returns the rows appended (0 on a rerun)."""
    return _run(spark, base_dir, kind, target_path, as_of, **params).count()


def meter_compression(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      target_path: str | None = None) -> DataFrame:
    """Append missing ten-minute means of the meter measures; returns the appended rows."""
    return _run(spark, base_dir, "meter_compression", target_path, as_of)


def pv_compression(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   target_path: str | None = None) -> DataFrame:
    """Append missing ten-minute means of the PV measures; returns the appended rows."""
    return _run(spark, base_dir, "pv_compression", target_path, as_of)


def meter_summarization(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        target_path: str | None = None) -> DataFrame:
    """Append missing ten-minute deltas of the meter measures; returns the appended rows."""
    return _run(spark, base_dir, "meter_summarization", target_path, as_of)


def pv_summarization(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     target_path: str | None = None) -> DataFrame:
    """Append missing ten-minute deltas of the PV measures; returns the appended rows."""
    return _run(spark, base_dir, "pv_summarization", target_path, as_of)


def rollup_backfill(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, budget: int = 10,
                    target_path: str | None = None) -> DataFrame:
    """Append each site's newest missing meter means, up to ``budget`` blocks; returns the appended rows."""
    return _run(spark, base_dir, "rollup_backfill", target_path, as_of, budget=budget)


def _history(rows: DataFrame, as_of: datetime, values: list[str]) -> DataFrame:
    """Year window of block rows, each value filled linearly in time per site, constant at both ends."""
    kept = R.history_window(rows, as_of).withColumn("_us", F.unix_micros("time"))
    chunked = S.with_chunk(kept, "time", 30 * MICROS_PER_DAY)
    return S.fill_linear(chunked, ["site_id"], [F.col("time")], "_us", values, leading="first", trailing="last")


def _year_of_deltas(spark: SparkSession, base_dir: str, as_of: datetime, source: str, blocks_path: str | None) -> DataFrame:
    """Block deltas of the year before ``as_of``: stored ones if a roll-up table is given, else from that year's readings."""
    measures, time_col = (METER_MEASURES, "device_time") if source == "meter" else (PV_MEASURES, "reading_time")
    if blocks_path:
        return R.history_window(read_target(spark, blocks_path, measures), as_of)
    readings = (_meter if source == "meter" else _pv)(spark, base_dir)
    # A block more, so that the first one of the year is whole.
    since = as_of - timedelta(days=365, minutes=2 * BLOCK_MINUTES)
    return R.block_deltas(readings.where(F.col(time_col) >= F.lit(since)), None, measures, time_col, as_of)


def history_electricity(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        meter_blocks: str | None = None, pv_blocks: str | None = None) -> DataFrame:
    """Import, export and PV yield per block over the year before ``as_of``.

    The history reports read the tables that ``meter_summarization`` and ``pv_summarization``
    keep, if their paths are given, and the raw readings of the year otherwise.
    """
    grid = ["elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2"]
    m = _year_of_deltas(spark, base_dir, as_of, "meter", meter_blocks).select("site_id", "time", *grid)
    p = _year_of_deltas(spark, base_dir, as_of, "pv", pv_blocks).select("site_id", "time", "total_elec_delivered")
    values = [*grid, "total_elec_delivered"]
    f = _history(m.join(p, ["site_id", "time"], "full"), as_of, values).na.drop(subset=values)
    return period_energy(f).select("site_id", "time", "from_PV_cum", "from_grid_cum", "to_grid_cum")


def history_cost(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, meter_blocks: str | None = None) -> DataFrame:
    """Electricity and gas cost per meter block over the year before ``as_of``."""
    grid = ["elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2"]
    (sites,) = tables(spark, base_dir, "sites")
    m = _year_of_deltas(spark, base_dir, as_of, "meter", meter_blocks).select("site_id", "time", *grid, "gas_used")
    f = _history(m, as_of, [*grid, "gas_used"]).na.drop(subset=grid)
    prices = sites.select("site_id", "price_import", "price_export", "price_gas")
    f = f.join(prices, "site_id", "left")
    p = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("price_import", "price_export", "price_gas")}
    elec = ((F.col("elec_used_t1") + F.col("elec_used_t2")) * p["price_import"]
            + (F.col("elec_returned_t1") + F.col("elec_returned_t2")) * p["price_export"])
    gas = F.col("gas_used") * F.lit(GAS_KWH_PER_M3) * p["price_gas"]
    return f.select("site_id", "time", elec.alias("elec_cost"), gas.alias("gas_cost"))


def history_gas(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, meter_blocks: str | None = None) -> DataFrame:
    """Gas energy per meter block over the year before ``as_of`` (11.2 kWh per m3)."""
    m = _year_of_deltas(spark, base_dir, as_of, "meter", meter_blocks).select("site_id", "time", "gas_used")
    f = _history(m, as_of, ["gas_used"]).na.drop(subset=["gas_used"])
    return scale_measures(f, ["gas_used"], HISTORY_GAS_KWH_PER_M3).select(
        "site_id", "time", F.col("gas_used").alias("gas_kwh"))


# Reference SQL (DuckDB). Blocks: origin 2023-12-31 23:00 UTC, 10 minutes, as_of 2025-01-01 00:00 UTC.
_O = epoch_micros(BLOCK_ORIGIN)
_L = 600_000_000
_KLAST = last_block_before(DEFAULT_AS_OF)
_ASOF = epoch_micros(DEFAULT_AS_OF)


def _blocks_sql(table: str, time_expr: str, cols: str, distinct: bool) -> str:
    src = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    return f"""
b0 AS (SELECT site_id, seq, {time_expr} AS t, {cols},
              (epoch_us({time_expr}) - {_O}) // {_L} AS k,
              (epoch_us({time_expr}) - {_O}) % {_L} = 0 AS edge FROM {src} x),
b AS (SELECT * EXCLUDE (k, edge), unnest(CASE WHEN edge THEN [k - 1, k] ELSE [k] END) AS kb FROM b0),
f AS (SELECT site_id, (epoch_us(min({time_expr})) - {_O}) // {_L} AS k0 FROM {table} GROUP BY site_id)"""


def _framed_sql(agg: str, measures: list[str]) -> str:
    return f"""SELECT site_id, make_timestamp({_O} + kb * {_L}) AS block_start,
  make_timestamp({_O} + (kb + 1) * {_L}) AS block_end, make_timestamp({_O} + kb * {_L} + {_L // 2}) AS time,
  {", ".join(measures)} FROM {agg} JOIN f USING (site_id) WHERE kb >= k0 AND kb <= {_KLAST}"""


def _means_sql(table: str, time_expr: str, measures: list[str]) -> str:
    return f"""WITH {_blocks_sql(table, time_expr, ", ".join(measures), True)},
a AS (SELECT site_id, kb, {", ".join(f"avg({m}) AS {m}" for m in measures)} FROM b GROUP BY ALL)
{_framed_sql("a", measures)}"""


def _deltas_sql(table: str, time_expr: str, measures: list[str]) -> str:
    d = ", ".join(f"arg_max_null({m}, (t, seq)) - arg_min_null({m}, (t, seq)) AS {m}" for m in measures)
    return f"""WITH {_blocks_sql(table, time_expr, ", ".join(measures), False)},
a AS (SELECT site_id, kb, {d} FROM b GROUP BY ALL)
{_framed_sql("a", measures)}"""


METER_COMPRESSION_SQL = _means_sql("meter_readings", "device_time", METER_MEASURES)
PV_COMPRESSION_SQL = _means_sql("pv_readings", "coalesce(device_time, system_response_time)", PV_MEASURES)
METER_SUMMARIZATION_SQL = _deltas_sql("meter_readings", "device_time", METER_MEASURES)
PV_SUMMARIZATION_SQL = _deltas_sql("pv_readings", "coalesce(device_time, system_response_time)", PV_MEASURES)
ROLLUP_BACKFILL_SQL = f"""
WITH m AS ({METER_COMPRESSION_SQL})
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY block_start DESC) AS rk FROM m)
WHERE rk <= 10
"""
BLOCK_COVERAGE_SQL = f"""
WITH {_blocks_sql("meter_readings", "device_time", "device_time AS dt", True)},
c AS (SELECT site_id, kb, count(*) AS source_rows FROM b GROUP BY ALL),
g AS (SELECT site_id, unnest(range(k0, {_KLAST} + 1)) AS kb FROM f)
SELECT site_id, make_timestamp({_O} + kb * {_L}) AS block_start, make_timestamp({_O} + (kb + 1) * {_L}) AS block_end,
  coalesce(source_rows, 0) AS source_rows, CASE WHEN coalesce(source_rows, 0) = 0 THEN 'faulty' ELSE 'todo' END AS status
FROM g LEFT JOIN c USING (site_id, kb)
"""


def _fill_time_sql(m: str, leading_first: bool) -> str:
    up = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = "(w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    bx = f"last_value(CASE WHEN {m} IS NOT NULL THEN x END IGNORE NULLS) OVER {up}"
    bv = f"last_value({m} IGNORE NULLS) OVER {up}"
    ax = f"first_value(CASE WHEN {m} IS NOT NULL THEN x END IGNORE NULLS) OVER {down}"
    av = f"first_value({m} IGNORE NULLS) OVER {down}"
    lead = f" WHEN {ax} IS NOT NULL THEN {av}" if leading_first else ""
    return (f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {bx} IS NOT NULL AND {ax} IS NOT NULL THEN "
            f"CASE WHEN {ax} = {bx} THEN {bv} ELSE {bv} + ({av} - {bv}) * (x - {bx}) / ({ax} - {bx}) END "
            f"WHEN {bx} IS NOT NULL THEN {bv}{lead} END AS {m}")


_GRID = ["elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2"]
_YEAR = f"epoch_us(time) BETWEEN {_ASOF - 365 * 86_400_000_000} AND {_ASOF}"


def _history_sql(source: str, values: list[str]) -> str:
    return f"""h AS (SELECT *, CAST(epoch_us(time) AS DOUBLE) AS x FROM ({source}) s WHERE {_YEAR}),
hf AS (SELECT site_id, time, {", ".join(_fill_time_sql(v, True) for v in values)} FROM h
       WINDOW w AS (PARTITION BY site_id ORDER BY time))"""


HISTORY_ELECTRICITY_SQL = f"""
WITH ms AS ({METER_SUMMARIZATION_SQL}), ps AS ({PV_SUMMARIZATION_SQL}),
j AS (SELECT site_id, time, {", ".join(_GRID)}, total_elec_delivered FROM ms FULL JOIN ps USING (site_id, time)),
{_history_sql("SELECT * FROM j", [*_GRID, "total_elec_delivered"])}
SELECT site_id, time, CASE WHEN total_elec_delivered / 1000 < 0 THEN 0 ELSE total_elec_delivered / 1000 END AS from_PV_cum,
  elec_used_t1 + elec_used_t2 AS from_grid_cum, elec_returned_t1 + elec_returned_t2 AS to_grid_cum
FROM hf WHERE {" AND ".join(f"{v} IS NOT NULL" for v in [*_GRID, "total_elec_delivered"])}
"""

HISTORY_COST_SQL = f"""
WITH ms AS ({METER_SUMMARIZATION_SQL}),
{_history_sql("SELECT * FROM ms", [*_GRID, "gas_used"])}
SELECT site_id, time,
  (elec_used_t1 + elec_used_t2) * coalesce(price_import, 0) + (elec_returned_t1 + elec_returned_t2) * coalesce(price_export, 0) AS elec_cost,
  gas_used * 11.6 * coalesce(price_gas, 0) AS gas_cost
FROM hf LEFT JOIN sites USING (site_id) WHERE {" AND ".join(f"{v} IS NOT NULL" for v in _GRID)}
"""

HISTORY_GAS_SQL = f"""
WITH ms AS ({METER_SUMMARIZATION_SQL}),
{_history_sql("SELECT * FROM ms", ["gas_used"])}
SELECT site_id, time, gas_used * 11.2 AS gas_kwh FROM hf WHERE gas_used IS NOT NULL
"""

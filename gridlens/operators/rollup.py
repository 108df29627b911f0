"""Block roll-ups: means and deltas over closed, fixed-length blocks.

Blocks are [origin + kL, origin + (k+1)L], closed at both ends, so a reading
on an edge counts in both neighbours (deltas of neighbouring blocks therefore
need not add up to a longer period's total). One fixed origin per target
table keeps the grid stable across clock changes.

A site's grid runs from the block holding its first reading to the last
block that ends strictly before ``as_of``. A block is written once: blocks
that already hold a target row are skipped, which makes reruns add nothing.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timefn import (BLOCK_MINUTES, BLOCK_ORIGIN, MICROS_PER_MINUTE, block_index, block_start,
                                       closed_blocks, last_block_before)
from gridlens.session import new_work_dir

K = "_k"


def _blocks(readings: DataFrame, time_col: str, origin: datetime, minutes: int) -> DataFrame:
    return readings.withColumn(K, F.explode(closed_blocks(time_col, origin, minutes)))


def _in_grid(blocks: DataFrame, readings: DataFrame, time_col: str, as_of: datetime, origin: datetime,
             minutes: int) -> DataFrame:
    """Keep blocks between the site's first block and the last block ending before ``as_of``."""
    first = readings.groupBy("site_id").agg(F.min(time_col).alias("_site_first"))
    return (blocks.where(F.col(K) <= F.lit(last_block_before(as_of, origin, minutes)))
            .join(first, "site_id").where(F.col(K) >= block_index("_site_first", origin, minutes))
            .drop("_site_first"))


def stored_blocks(target: DataFrame, origin: datetime = BLOCK_ORIGIN, minutes: int = BLOCK_MINUTES) -> DataFrame:
    """(site_id, block) pairs that already hold a target row (a row whose time lies in the block)."""
    return _blocks(target.select("site_id", "time"), "time", origin, minutes).select("site_id", K).distinct()


def _frame(agg: DataFrame, measures: list[str], origin: datetime, minutes: int) -> DataFrame:
    length = minutes * MICROS_PER_MINUTE
    start = block_start(K, origin, minutes)
    return agg.select(
        "site_id", start.alias("block_start"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(length)).alias("block_end"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(length // 2)).alias("time"), *measures)


def _candidates(readings: DataFrame, target: DataFrame | None, time_col: str, as_of: datetime,
                origin: datetime, minutes: int, aggs: list[Column], dedup: bool) -> DataFrame:
    b = _blocks(readings, time_col, origin, minutes)
    if dedup:
        b = b.dropDuplicates(["site_id", K, "seq"])
    agg = b.groupBy("site_id", K).agg(*aggs)
    agg = _in_grid(agg, readings, time_col, as_of, origin, minutes)
    if target is not None:
        agg = agg.join(stored_blocks(target, origin, minutes), ["site_id", K], "left_anti")
    return agg


def block_means(readings: DataFrame, target: DataFrame | None, measures: list[str], time_col: str,
                as_of: datetime, origin: datetime = BLOCK_ORIGIN, minutes: int = BLOCK_MINUTES) -> DataFrame:
    """New block rows: the mean of each measure's non-null values (stored copies count once)."""
    agg = _candidates(readings.select("site_id", "seq", time_col, *measures), target, time_col, as_of, origin,
                      minutes, [F.avg(m).alias(m) for m in measures], dedup=True)
    return _frame(agg, measures, origin, minutes)


def delta_aggs(measures: list[str], time_col: str) -> list[Column]:
    order = F.struct(time_col, "seq")
    vals = F.struct(*measures)
    return [F.min_by(vals, order).alias("_first"), F.max_by(vals, order).alias("_last")]


def block_deltas(readings: DataFrame, target: DataFrame | None, measures: list[str], time_col: str,
                 as_of: datetime, origin: datetime = BLOCK_ORIGIN, minutes: int = BLOCK_MINUTES) -> DataFrame:
    """New block rows: last minus first value of each measure, in (time, seq) order.

    One reading gives 0; a counter reset gives a negative delta; null if
    either end is null. Copies cannot change a first or last row, so no
    de-duplication shuffle is needed.
    """
    agg = _candidates(readings.select("site_id", "seq", time_col, *measures), target, time_col, as_of, origin,
                      minutes, delta_aggs(measures, time_col), dedup=False)
    agg = agg.select("site_id", K, *[(F.col(f"_last.{m}") - F.col(f"_first.{m}")).alias(m) for m in measures])
    return _frame(agg, measures, origin, minutes)


def _within_days(time_col: str, days: list[date]) -> Column:
    """Whether a time lies in one of the UTC days, as plain ranges that reach the scan."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and day - ranges[-1][1] <= timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    bounds = [[datetime.combine(d, time(), timezone.utc) for d in (a, b + timedelta(days=1))] for a, b in ranges]
    return reduce(or_, [(F.col(time_col) >= F.lit(a)) & (F.col(time_col) < F.lit(b)) for a, b in bounds], F.lit(False))


def backfill_means(readings: DataFrame, target: DataFrame | None, measures: list[str], time_col: str,
                   as_of: datetime, budget: int = 10, origin: datetime = BLOCK_ORIGIN,
                   minutes: int = BLOCK_MINUTES) -> DataFrame:
    """At most ``budget`` new mean blocks per site, newest first; empty blocks use no budget.

    The blocks are chosen first, from the times of the readings alone. Then only the days
    of the chosen blocks are read whole.
    """
    spark = readings.sparkSession
    missing = _candidates(readings.select("site_id", "seq", time_col), target, time_col, as_of, origin, minutes,
                          [F.count(F.lit(1)).alias("_n")], dedup=False)
    newest = Window.partitionBy("site_id").orderBy(F.col(K).desc())
    path = new_work_dir(spark, "backfill-blocks")
    missing.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= budget).select("site_id", K).write.parquet(path)
    chosen = spark.read.schema(f"site_id long, {K} long").parquet(path)
    edges = F.explode(F.array(F.to_date(block_start(K, origin, minutes)), F.to_date(block_start(F.col(K) + 1, origin, minutes))))
    days = [r.day for r in chosen.select(edges.alias("day")).distinct().collect()]
    near = readings.select("site_id", "seq", time_col, *measures).where(_within_days(time_col, days))
    rows = _blocks(near, time_col, origin, minutes).join(chosen, ["site_id", K], "left_semi").dropDuplicates(["site_id", K, "seq"])
    return _frame(rows.groupBy("site_id", K).agg(*[F.avg(m).alias(m) for m in measures]), measures, origin, minutes)


def block_coverage(readings: DataFrame, target: DataFrame | None, time_col: str, as_of: datetime,
                   origin: datetime = BLOCK_ORIGIN, minutes: int = BLOCK_MINUTES) -> DataFrame:
    """One row per site and grid block: distinct source rows and faulty/closed/todo status.

    Only blocks with readings are counted, joined and sorted. Each of them then yields itself and
    the empty blocks up to the site's next one, so the grid, which can be far larger than the
    readings, is never shuffled.
    """
    last = last_block_before(as_of, origin, minutes)
    rows = _blocks(readings.select("site_id", "seq", time_col), time_col, origin, minutes).where(F.col(K) <= last)
    counts = (rows.withColumn("_starts", block_index(time_col, origin, minutes) == F.col(K)).repartition("site_id", K)
              .dropDuplicates(["site_id", K, "seq"]).groupBy("site_id", K)
              .agg(F.count(F.lit(1)).alias("_n"), F.max("_starts").alias("_starts")))
    status = F.lit("todo")
    if target is not None:
        counts = counts.join(stored_blocks(target, origin, minutes).withColumn("_stored", F.lit(True)), ["site_id", K], "left")
        status = F.when(F.col("_stored"), "closed").otherwise(status)
    site = Window.partitionBy("site_id").orderBy(K)
    # A site's first reading on an edge also ends the block before it, where the grid has not begun.
    known = counts.withColumns({"_next": F.coalesce(F.lead(K).over(site), F.lit(last + 1)), "_earlier": F.lag(K).over(site)}).where(
        F.col("_starts") | F.col("_earlier").isNotNull())
    grid = known.withColumnRenamed(K, "_known").withColumn(K, F.explode(F.sequence("_known", F.col("_next") - 1)))
    counted = F.col(K) == F.col("_known")
    grid = grid.withColumns({"source_rows": F.when(counted, F.col("_n")).otherwise(0), "status": F.when(counted, status).otherwise("faulty")})
    framed = _frame(grid, ["source_rows", "status"], origin, minutes)
    return framed.select("site_id", "block_start", "block_end", "source_rows", "status")


def append_new_blocks(new_rows: DataFrame, target_path: str) -> DataFrame:
    """Append block rows to a Parquet target; returns the appended rows.

    The rows are first written to a staging table in the shared work folder,
    which fixes them (recomputation cannot see the target change) and cuts
    their lineage; the staged table is then appended in one write.
    """
    spark = new_rows.sparkSession
    stage = new_work_dir(spark, "staged-blocks")
    new_rows.write.parquet(stage)
    staged = spark.read.parquet(stage)
    if not staged.isEmpty():
        staged.write.mode("append").parquet(target_path)
    return staged


def history_window(rows: DataFrame, as_of: datetime, days: int = 365) -> DataFrame:
    """Blocks whose midpoint lies in [as_of - days, as_of]."""
    from gridlens.operators.align import last_n_days

    return last_n_days(rows, "time", as_of, days)

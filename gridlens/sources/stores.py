"""Stores: long points, date and value-bucket partitioned tables, retention purge, checked append."""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.timefn import LOCAL_TZ, local_date
from gridlens.session import new_work_dir


def points_to_wide(points: DataFrame, start: datetime, stop: datetime, fields: list[str],
                   measurement: str = "dsmr") -> DataFrame:
    """Pivot long points of one measurement in [start, stop] into one row per site and time.

    Several points of one field at one time keep the largest value.
    """
    kept = points.where((F.col("_measurement") == measurement) & F.col("_time").between(F.lit(start), F.lit(stop)))
    wide = kept.groupBy("site_id", "_time").pivot("_field", fields).agg(F.max("_value"))
    return wide.select("site_id", F.col("_time").alias("time"), *fields)


def wide_to_points(rows: DataFrame, fields: list[str], time_col: str = "device_time",
                   measurement: str = "dsmr") -> DataFrame:
    """One point per distinct row and non-null measure, the inverse of :func:`points_to_wide`."""
    d = rows.dropDuplicates(["seq"])
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("_field"), F.col(f).alias("_value")) for f in fields]))
    return (d.select("site_id", "seq", F.col(time_col).alias("_time"), pairs.alias("p"))
            .select("site_id", "seq", F.lit(measurement).alias("_measurement"), "p._field", "p._value", "_time")
            .where(F.col("_value").isNotNull()))


def gathered(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring rows of one output partition together, so that it gets few files however many tasks made them.

    Adaptive execution splits a partition that outgrows its advisory size over several tasks.
    """
    return rows.hint("rebalance", *[F.col(c) for c in columns])


def _local_day(ts: datetime, tz: str) -> str:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(ZoneInfo(tz)).date().isoformat()


def write_by_day(rows: DataFrame, path: str, time_col: str = "device_time", tz: str = LOCAL_TZ,
                 keep_copies: bool = False) -> None:
    """Append captures partitioned by the local date of ``time_col`` (column ``day``).

    Rows stored twice are written once, unless ``keep_copies`` is set.
    """
    rows = rows if keep_copies else rows.dropDuplicates(["seq"])
    gathered(rows.withColumn("day", local_date(time_col, tz)), "day").write.mode("append").partitionBy("day").parquet(path)


def read_time_range(spark: SparkSession, path: str, start: datetime, stop: datetime,
                    time_col: str = "device_time", tz: str = LOCAL_TZ) -> DataFrame:
    """Rows with start <= time <= stop; only day partitions that can hold them are read."""
    df = spark.read.parquet(path)
    days = F.col("day").between(F.lit(_local_day(start, tz)).cast("date"), F.lit(_local_day(stop, tz)).cast("date"))
    return df.where(days & F.col(time_col).between(F.lit(start), F.lit(stop)))


def value_bucket(value) -> F.Column:
    """Bucket of a float: value * 10 truncated toward zero (null stays null)."""
    return (F.col(value) * 10).cast("int") if isinstance(value, str) else (value * 10).cast("int")


def write_by_bucket(rows: DataFrame, path: str, field: str) -> None:
    """Append distinct captures partitioned by the value bucket of ``field`` (column ``bucket``)."""
    rows = rows.dropDuplicates(["seq"]).withColumn("bucket", value_bucket(field))
    gathered(rows, "bucket").write.mode("append").partitionBy("bucket").parquet(path)


def read_value_range(spark: SparkSession, path: str, field: str, lo: float, hi: float) -> DataFrame:
    """Rows with lo <= field <= hi; only buckets trunc(lo*10)..trunc(hi*10) are read."""
    df = spark.read.parquet(path)
    return df.where(F.col("bucket").between(int(lo * 10), int(hi * 10)) & F.col(field).between(lo, hi))


UNDO = "_purge"  # folder of a store that holds the old days while they are being replaced; readers skip it


def _folder(spark: SparkSession, path: str):
    """The Hadoop path of a folder and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the folder above its new place."""
    (a, fs), (b, _) = _folder(spark, source), _folder(spark, target)
    fs.mkdirs(b.getParent())
    if not fs.rename(a, b):
        raise OSError(f"cannot move {source} to {target}")


def undo_unfinished_purge(spark: SparkSession, path: str) -> bool:
    """Put back the days that an interrupted purge had begun to replace. Returns whether there were any."""
    path = path.rstrip("/")
    old, fs = _folder(spark, f"{path}/{UNDO}")
    if not fs.exists(old):
        return False
    aside = new_work_dir(spark, "purge-undone")
    for day in [f.getPath().getName() for f in fs.listStatus(old)]:
        if fs.exists(_folder(spark, f"{path}/{day}")[0]):
            move_folder(spark, f"{path}/{day}", f"{aside}/{day}")
        move_folder(spark, f"{path}/{UNDO}/{day}", f"{path}/{day}")
    fs.delete(old, False)
    return True


def purge_range(spark: SparkSession, path: str, start: datetime, stop: datetime,
                time_col: str = "device_time", tz: str = LOCAL_TZ) -> list[str]:
    """Remove rows with start <= time <= stop from a day-partitioned store.

    Only the touched day partitions are replaced, and rows outside the range
    are kept exactly as stored (copies included). The new partitions are written aside
    first. Then the old ones move into an undo folder as the new ones take their places;
    a failure moves them back, and after a crash the next purge or
    :func:`undo_unfinished_purge` does so. Days left without rows stay as an empty
    partition. Returns the touched days. The work folder must be on the store's file system.
    """
    path = path.rstrip("/")
    undo_unfinished_purge(spark, path)
    store = spark.read.parquet(path)
    touched = F.col("day").between(F.lit(_local_day(start, tz)).cast("date"), F.lit(_local_day(stop, tz)).cast("date"))
    hit_days = sorted(r[0].isoformat() for r in store.where(touched & F.col(time_col).between(
        F.lit(start), F.lit(stop))).select("day").distinct().collect())
    if not hit_days:
        return []
    in_days = F.col("day").isin([F.lit(d).cast("date") for d in hit_days])
    # A reading without a time lies in no range.
    survivors = store.where(in_days & ~F.coalesce(F.col(time_col).between(F.lit(start), F.lit(stop)), F.lit(False)))
    stage = new_work_dir(spark, "purge-stage")
    gathered(survivors, "day").write.partitionBy("day").parquet(stage)
    empty = spark.createDataFrame([], T.StructType([f for f in store.schema.fields if f.name != "day"]))
    _, fs = _folder(spark, path)
    for day in hit_days:
        if not fs.exists(_folder(spark, f"{stage}/day={day}")[0]):
            empty.write.parquet(f"{stage}/day={day}")
    try:
        for day in hit_days:
            move_folder(spark, f"{path}/day={day}", f"{path}/{UNDO}/day={day}")
            move_folder(spark, f"{stage}/day={day}", f"{path}/day={day}")
    except Exception:
        undo_unfinished_purge(spark, path)
        raise
    # Moving the undo folder away settles the purge in one step; it was made above and goes with the removed rows.
    move_folder(spark, f"{path}/{UNDO}", f"{stage}/{UNDO}")
    fs.delete(_folder(spark, f"{stage}/{UNDO}")[0], True)
    spark.catalog.refreshByPath(path)
    return hit_days


def schema_difference(batch: T.StructType, target: T.StructType) -> str:
    """Human-readable difference between two schemas compared as sets of (name, type)."""
    b = {(f.name, f.dataType.simpleString()) for f in batch.fields}
    t = {(f.name, f.dataType.simpleString()) for f in target.fields}
    parts = []
    if b - t:
        parts.append("unexpected " + ", ".join(f"{n} {d}" for n, d in sorted(b - t)))
    if t - b:
        parts.append("missing " + ", ".join(f"{n} {d}" for n, d in sorted(t - b)))
    return "; ".join(parts)


def append_checked(spark: SparkSession, batch: DataFrame, path: str) -> tuple[bool, int, str]:
    """Append ``batch`` to the table at ``path`` only when its columns and types match.

    Columns are compared by name and type in any order; a table that does not
    exist yet or has no rows accepts any batch. Returns (accepted, rows appended, difference).
    """
    try:
        table = spark.read.parquet(path)
        target, mode = (None, "overwrite") if table.isEmpty() else (table.schema, "append")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        target, mode = None, "append"
    if target is not None:
        diff = schema_difference(batch.schema, target)
        if diff:
            return False, 0, diff
        batch = batch.select(*target.fieldNames())
    stage = new_work_dir(spark, "append-stage")
    batch.write.parquet(stage)
    staged = spark.read.parquet(stage)
    n = staged.count()
    staged.write.mode(mode).parquet(path)
    return True, n, ""


def feed_messages(rows: DataFrame, measures: list[str], topic_prefix: str = "meter/",
                  time_col: str = "device_time", batch_col: str = "system_time") -> DataFrame:
    """One JSON message per site and UTC hour of arrival, rows ordered by time then seq.

    A message holds one site-hour of readings, which the polling rate bounds.
    """
    d = rows.dropDuplicates(["seq"]).withColumn("hour", F.date_trunc("hour", batch_col))
    obj = F.struct(F.col(time_col).alias("_t"), F.col("seq").alias("_s"),
                   F.struct(F.floor(F.unix_micros(time_col) / 1000).alias("time"), *measures).alias("_o"))
    agg = d.groupBy("site_id", "hour").agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(obj)).alias("_rows"))
    payload = F.to_json(F.transform("_rows", lambda r: r["_o"]), {"ignoreNullFields": "false"})
    return agg.select("site_id", "hour", F.concat(F.lit(topic_prefix), F.col("site_id").cast("string")).alias("topic"),
                      "n_rows", payload.alias("payload"))


def publish_feed(messages: DataFrame, out_dir: str) -> None:
    """Append each message to the feed sink, a message table with one folder per UTC day of arrival."""
    dated = messages.withColumn("day", F.to_date("hour"))
    gathered(dated, "day").write.mode("append").partitionBy("day").parquet(out_dir)

"""File and store jobs: CSV and document logs, points, partitioned stores, purge, checked append, feed.

Jobs that write a store put it in a fresh folder below the session's
checkpoint folder and return what the store reads back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.timefn import epoch_micros
from gridlens.plans.common import tables
from gridlens.session import new_work_dir
from gridlens.sources import logs as L
from gridlens.sources import stores as ST
from gridlens.sources.tables import METER_COLUMNS, METER_MEASURES

YEAR_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
YEAR_END = datetime(2025, 1, 1, tzinfo=timezone.utc)
PURGE_START = datetime(2024, 1, 2, 0, 0, tzinfo=timezone.utc)
PURGE_STOP = datetime(2024, 1, 3, 12, 0, tzinfo=timezone.utc)


def read_csv_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every CSV store log, one inferred type per column."""
    (lines,) = tables(spark, base_dir, "store_lines")
    return L.read_csv_log(lines)


def write_csv_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the CSV log files that hold the meter readings, one file per site and UTC date."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    path = new_work_dir(spark, "csv-log")
    L.write_csv_log(meter, path)
    return L.csv_log_lines(spark, path)


def document_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every document-store dump."""
    (lines,) = tables(spark, base_dir, "store_lines")
    return L.document_import(lines)


def document_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter readings as document-store JSON documents, also written as JSON lines per site."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    out = new_work_dir(spark, "documents")
    L.write_documents(L.document_export(meter), out)
    return spark.read.text(out).select(F.col("site_id").cast("long"),
                                       F.get_json_object("value", "$.seq").cast("long").alias("seq"),
                                       F.col("value").alias("doc"))


def points_to_wide(spark: SparkSession, base_dir: str, start: datetime = YEAR_START, stop: datetime = YEAR_END,
                   measurement: str = "dsmr") -> DataFrame:
    """Meter rows pivoted from exported points for a time range."""
    (points,) = tables(spark, base_dir, "points")
    return ST.points_to_wide(points, start, stop, METER_MEASURES, measurement)


def wide_to_points(spark: SparkSession, base_dir: str, measurement: str = "dsmr") -> DataFrame:
    """Meter readings as long points of one measurement."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    return ST.wide_to_points(meter, METER_MEASURES, "device_time", measurement)


def date_partitioned_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter readings written partitioned by local date and read back."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    path = new_work_dir(spark, "by-day")
    ST.write_by_day(meter, path)
    return spark.read.parquet(path).select(*METER_COLUMNS, "day")


def bucket_partitioned_store(spark: SparkSession, base_dir: str, field: str = "actual_elec_used") -> DataFrame:
    """Meter readings written partitioned by value bucket of ``field`` and read back."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    path = new_work_dir(spark, "by-bucket")
    ST.write_by_bucket(meter, path, field)
    return spark.read.parquet(path).select("seq", "site_id", "device_time", field, F.col("bucket").cast("int"))


def purge_range(spark: SparkSession, base_dir: str, start: datetime = PURGE_START,
                stop: datetime = PURGE_STOP) -> DataFrame:
    """A day-partitioned meter store after removing readings in [start, stop]."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    path = new_work_dir(spark, "purge")
    ST.write_by_day(meter, path, keep_copies=True)
    ST.purge_range(spark, path, start, stop)
    return spark.read.parquet(path).select(*METER_COLUMNS)


def append_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema-checked appends of differently shaped meter batches; one report row per batch.

    The report is also written as a table, which holds the schema difference of each rejected batch.
    """
    (meter,) = tables(spark, base_dir, "meter_readings")
    target = new_work_dir(spark, "append-target")
    meter.write.parquet(target)
    batches = {
        "same": meter,
        "reordered": meter.select(*reversed(meter.columns)),
        "missing": meter.drop("gas_used"),
        "extra": meter.withColumn("note", F.lit("extra column")),
        "retyped": meter.withColumn("seq", F.col("seq").cast("string")),
    }
    report = []
    for name, batch in batches.items():
        ok, n, diff = ST.append_checked(spark, batch, target)
        report.append((name, ok, n, diff))
    ok, n, diff = ST.append_checked(spark, batches["extra"], new_work_dir(spark, "append-empty"))
    report.append(("into_empty", ok, n, diff))
    out = new_work_dir(spark, "append-report")
    spark.createDataFrame(report, "batch string, accepted boolean, rows_appended bigint, difference string").write.parquet(out)
    return spark.read.parquet(out).select("batch", "accepted", "rows_appended")


def feed_publishing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site hourly JSON messages of meter readings, also written to the feed sink."""
    (meter,) = tables(spark, base_dir, "meter_readings")
    messages = ST.feed_messages(meter, METER_MEASURES)
    out = new_work_dir(spark, "feed")
    ST.publish_feed(messages, out)
    return spark.read.parquet(out).select("site_id", "hour", "topic", "n_rows", "payload")


def zero_series(spark: SparkSession, base_dir: str, start: datetime = YEAR_START, stop: datetime = YEAR_END,
                points: int = 100) -> DataFrame:
    """An all-zero PV series for every site without an inverter."""
    (sites,) = tables(spark, base_dir, "sites")
    s, e = epoch_micros(start), epoch_micros(stop)
    i = F.col("i").cast("long")
    offset = F.expr(f"({e - s} * i) div {points}")
    zero = F.lit(0.0)
    return (sites.where(F.col("pv_vendor").isNull())
            .select("site_id", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
            .select("site_id", "i", F.timestamp_micros(F.lit(s) + offset).alias("time"),
                    zero.alias("actual_elec_delivered"), zero.alias("day_elec_delivered"),
                    zero.alias("total_elec_delivered")))


_MEAS = ", ".join(METER_MEASURES)

POINTS_TO_WIDE_SQL = f"""
SELECT site_id, _time AS time, {", ".join(f"max(_value) FILTER (WHERE _field = '{m}') AS {m}" for m in METER_MEASURES)}
FROM points WHERE _measurement = 'dsmr' AND _time BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY site_id, _time
"""

WIDE_TO_POINTS_SQL = f"""
SELECT site_id, seq, 'dsmr' AS _measurement, _field, _value, device_time AS _time
FROM (SELECT DISTINCT * FROM meter_readings) UNPIVOT (_value FOR _field IN ({_MEAS}))
"""

DATE_PARTITIONED_STORE_SQL = """
SELECT DISTINCT *, (device_time AT TIME ZONE 'Europe/Amsterdam')::DATE AS day FROM meter_readings
"""

BUCKET_PARTITIONED_STORE_SQL = """
SELECT DISTINCT seq, site_id, device_time, actual_elec_used, trunc(actual_elec_used * 10)::INT AS bucket FROM meter_readings
"""

PURGE_RANGE_SQL = """
SELECT * FROM meter_readings
WHERE NOT (device_time BETWEEN TIMESTAMPTZ '2024-01-02 00:00:00+00' AND TIMESTAMPTZ '2024-01-03 12:00:00+00')
"""

ZERO_SERIES_SQL = f"""
SELECT site_id, i::INT AS i, make_timestamp({epoch_micros(YEAR_START)} + ({epoch_micros(YEAR_END) - epoch_micros(YEAR_START)} * i) // 100) AS time,
  0.0::DOUBLE AS actual_elec_delivered, 0.0::DOUBLE AS day_elec_delivered, 0.0::DOUBLE AS total_elec_delivered
FROM sites, range(100) r(i) WHERE pv_vendor IS NULL
"""

APPEND_CHECKED_SQL = """
SELECT * FROM (VALUES ('same', true, (SELECT count(*) FROM meter_readings)),
  ('reordered', true, (SELECT count(*) FROM meter_readings)), ('missing', false, 0), ('extra', false, 0),
  ('retyped', false, 0), ('into_empty', true, (SELECT count(*) FROM meter_readings))) t(batch, accepted, rows_appended)
"""

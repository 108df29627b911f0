"""Declared schemas and readers for the telemetry tables.

Readers pass the declared schema to Spark so scans never infer types and the
same schemas drive streaming sources. Measures are doubles; times are UTC
instants; ``seq`` is arrival order and identifies a stored capture (rows that
share it are identical copies of one write).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METER_COUNTERS = ["elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2", "gas_used"]
METER_MEASURES = [
    "elec_used_t1", "elec_used_t2", "elec_returned_t1", "elec_returned_t2",
    "actual_elec_used", "actual_elec_returned", "actual_tariff", "gas_used",
]
PV_MEASURES = ["actual_elec_delivered", "day_elec_delivered", "total_elec_delivered"]

_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("site_id", _L), ("site_name", _S), ("pv_vendor", _S), ("has_gas", T.BooleanType()),
        ("price_import", _D), ("price_export", _D), ("price_gas", _D), ("charge_mode", _S),
        ("upper_w", _D), ("deadband_w", _D), ("charger_w", _D), ("dwell_s", T.IntegerType()),
        ("mean_s", T.IntegerType()), ("analog_channel", T.IntegerType()), ("analog_offset", _D),
        ("analog_gain", _D), ("installed_on", T.DateType())),
    "meter_readings": _schema(
        ("seq", _L), ("site_id", _L), ("device_time", _TS), ("system_time", _TS),
        *[(m, _D) for m in METER_MEASURES]),
    "pv_readings": _schema(
        ("seq", _L), ("site_id", _L), ("device_time", _TS), ("system_request_time", _TS),
        ("system_response_time", _TS), *[(m, _D) for m in PV_MEASURES]),
    "weather_log": _schema(
        ("seq", _L), ("site_id", _L), ("system_request_time", _TS), ("system_response_time", _TS),
        ("forecast", _S)),
    "telegrams": _schema(
        ("seq", _L), ("site_id", _L), ("request_time", _TS), ("response_time", _TS), ("payload", _S)),
    "inverter_payloads": _schema(
        ("seq", _L), ("site_id", _L), ("vendor", _S), ("request_time", _TS), ("response_time", _TS),
        ("payload", _S)),
    "register_catalogue": _schema(
        ("tag", _S), ("register_key", _S), ("required", T.BooleanType()), ("active", T.BooleanType()),
        ("grp", _S), ("kind", _S), ("unit", _S), ("label", _S)),
    "analog_samples": _schema(
        ("seq", _L), ("site_id", _L), ("channel", T.IntegerType()), ("sample_time", _TS), ("raw", _D)),
    "points": _schema(
        ("site_id", _L), ("_measurement", _S), ("_field", _S), ("_value", _D), ("_time", _TS),
        ("_start", _TS), ("_stop", _TS), ("result", _S)),
    "hourly_energy": _schema(("seq", _L), ("site_id", _L), ("hour", _TS), ("pv_wh", _D), ("used_wh", _D)),
    "hourly_forecasts": _schema(
        ("seq", _L), ("site_id", _L), ("issued_at", _TS), ("hour", _TS), ("clouds", _D), ("irradiance", _D), ("temp", _D)),
    "store_lines": _schema(("path", _S), ("line_no", _L), ("text", _S)),
}

METER_COLUMNS = SCHEMAS["meter_readings"].fieldNames()
PV_COLUMNS = SCHEMAS["pv_readings"].fieldNames()


# Files that one micro-batch takes at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 256


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A table stored as a folder of files streams that folder; a table stored
    as one file streams its parent folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def pv_time() -> Column:
    """A PV reading's time: the inverter clock, else the response time."""
    return F.coalesce(F.col("device_time"), F.col("system_response_time"))

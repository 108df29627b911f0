"""Ingest jobs: meter telegrams, Fronius and SMA responses, weather archive, analog calibration.

The logger jobs run a stream with an ``availableNow`` trigger into a fresh
folder below the session's checkpoint folder and return the table they
wrote; :func:`start_logger` is the long-running form for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import ingest as I
from gridlens.plans.common import tables
from gridlens.session import ensure_utc, new_work_dir
from gridlens.sources.tables import FILES_PER_BATCH, METER_COLUMNS, PV_COLUMNS, read_table, stream_table
from gridlens.streaming.loggers import Output, run_logger

_WITH_DAY = ["day"]


def _loggers(spark: SparkSession, base_dir: str) -> dict:
    catalogue = read_table(spark, base_dir, "register_catalogue")
    return {
        "meter": ("telegrams", lambda raw: raw, I.decode_telegrams,
                  [Output("meter", lambda d: I.accepted(d, METER_COLUMNS + _WITH_DAY)),
                   Output("quarantine", lambda d: d.where(F.col("reason").isNotNull())
                          .select(*I.REJECT_COLUMNS, "day"))]),
        "fronius": ("inverter_payloads", lambda raw: raw.where(F.col("vendor") == "fronius"), I.decode_fronius,
                    [Output("pv", lambda d: I.accepted(d, PV_COLUMNS + _WITH_DAY)),
                     Output("quarantine", lambda d: d.where(F.col("reason").isNotNull())
                            .select(*I.REJECT_COLUMNS, "day"))]),
        "sma": ("inverter_payloads", lambda raw: raw.where(F.col("vendor") == "sma"),
                lambda b: I.decode_sma(b, catalogue),
                [Output("pv", lambda d: I.accepted(d, PV_COLUMNS + _WITH_DAY)),
                 Output("quarantine", lambda d: d.where(F.col("reason").isNotNull())
                        .select(*I.REJECT_COLUMNS, "day"))]),
        "weather": ("weather_log", lambda raw: raw,
                    lambda b: I.weather_archive(b).withColumn("reason", F.lit(None).cast("string")),
                    [Output("archive", lambda d: d.drop("reason"))]),
    }


def start_logger(spark: SparkSession, base_dir: str, kind: str, out_dir: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH):
    """Start the ``kind`` logger (meter, fronius, sma, weather) reading ``base_dir``.

    With the folders of an earlier run it goes on where that one stopped.
    """
    ensure_utc(spark)
    table, pick, decode, outputs = _loggers(spark, base_dir)[kind]
    source = pick(stream_table(spark, base_dir, table, max_files_per_trigger))
    return run_logger(source, decode, outputs, out_dir, checkpoint, available_now, processing_time)


def _run_and_read(spark: SparkSession, base_dir: str, kind: str, output: str, columns: list[str]) -> DataFrame:
    work = new_work_dir(spark, f"{kind}-logger")
    q = start_logger(spark, base_dir, kind, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out/{output}").select(*columns)


def _key_first(columns: list[str]) -> list[str]:
    return ["site_id", "seq", *[c for c in columns if c not in ("site_id", "seq")]]


def meter_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed meter rows decoded from the raw telegram stream."""
    return _run_and_read(spark, base_dir, "meter", "meter", _key_first(METER_COLUMNS))


def fronius_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed PV rows from the Fronius response stream."""
    return _run_and_read(spark, base_dir, "fronius", "pv", _key_first(PV_COLUMNS))


def sma_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed PV rows from the SMA response stream."""
    return _run_and_read(spark, base_dir, "sma", "pv", _key_first(PV_COLUMNS))


def weather_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather archive, partitioned by local request date."""
    return _run_and_read(spark, base_dir, "weather", "archive",
                         ["seq", "site_id", "system_request_time", "system_response_time", "forecast", "day"])


def analog_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrated analog input values."""
    samples, sites = tables(spark, base_dir, "analog_samples", "sites")
    return I.calibrate_analog(samples, sites.select("site_id", "analog_channel", "analog_offset", "analog_gain"))


def telegram_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected telegrams per site, local day and reason."""
    (raw,) = tables(spark, base_dir, "telegrams")
    return I.telegram_rejects(I.decode_telegrams(raw))


ANALOG_LOGGING_SQL = """
WITH d AS (SELECT DISTINCT * FROM analog_samples)
SELECT seq, d.site_id, channel, sample_time, raw,
  CASE WHEN channel = analog_channel THEN coalesce(analog_offset, 0) ELSE 0 END
  + raw * CASE WHEN channel = analog_channel THEN coalesce(analog_gain, 1) ELSE 1 END AS value
FROM d LEFT JOIN sites USING (site_id)
"""

WEATHER_LOGGING_SQL = """
SELECT DISTINCT seq, site_id, system_request_time, system_response_time, forecast,
  (system_request_time AT TIME ZONE 'Europe/Amsterdam')::DATE AS day FROM weather_log
"""

"""Charge-control jobs: per-reading decisions and daily charger on-time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import control as C
from gridlens.plans.common import tables


def charge_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charger on/off state per site after each meter reading time."""
    meter, sites = tables(spark, base_dir, "meter_readings", "sites")
    settings = sites.select("site_id", *C.SETTINGS)
    return C.charge_decisions(meter.select("site_id", "seq", "device_time", "actual_elec_used",
                                           "actual_elec_returned"), settings)


def charging_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charger on-time and switches per site and local day."""
    return C.charging_hours(charge_control(spark, base_dir))

"""Solar forecast job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import forecast as FC
from gridlens.plans.common import tables


def solar_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted PV energy per site and hour, beside the realised energy where known."""
    weather, pv = tables(spark, base_dir, "weather_log", "pv_readings")
    return FC.solar_forecast(weather, pv)

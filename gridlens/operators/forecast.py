"""PV yield forecast from weather forecasts.

Each weather response carries hourly cloud cover for the site's location.
An irradiance proxy combines the sun's elevation (from latitude, longitude
and time) with a cloud attenuation factor. A per-site gain maps the proxy to
energy: least squares through the origin, fitted on the days before each
forecast, with a fleet-wide gain for sites that have no history yet. All of it is built-in expressions and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.tables import pv_time

FORECAST_SCHEMA = ("lat double, lon double, hourly array<struct<dt: bigint, temp: double, clouds: double, "
                   "wind_speed: double, pop: double>>")
RAD = math.pi / 180.0


def sun_elevation_sine(lat: Column, lon: Column, ts: Column) -> Column:
    """Sine of the sun's elevation at a UTC instant (simple declination and hour-angle model)."""
    day = F.dayofyear(ts)
    hours = F.hour(ts) + F.minute(ts) / 60.0
    decl = F.lit(23.44 * RAD) * F.sin(F.lit(2 * math.pi / 365.0) * (day + 284))
    hour_angle = F.lit(15.0 * RAD) * (hours + lon / 15.0 - 12.0)
    return F.sin(lat * RAD) * F.sin(decl) + F.cos(lat * RAD) * F.cos(decl) * F.cos(hour_angle)


def irradiance_proxy(lat: Column, lon: Column, ts: Column, clouds: Column) -> Column:
    """Clear-sky elevation term scaled by cloud attenuation (1 - 0.75 * cover^3.4)."""
    sun = F.greatest(sun_elevation_sine(lat, lon, ts), F.lit(0.0))
    cover = F.least(F.greatest(F.coalesce(clouds, F.lit(0.0)) / 100.0, F.lit(0.0)), F.lit(1.0))
    return sun * (1 - 0.75 * F.pow(cover, 3.4))


def forecast_hours(weather: DataFrame) -> DataFrame:
    """Hourly forecast entries, one row per site, issue and hour."""
    w = weather.dropDuplicates(["site_id", "seq"]).where(F.col("forecast").isNotNull())
    j = F.from_json("forecast", FORECAST_SCHEMA)
    e = w.select("site_id", F.col("system_request_time").alias("issued"), j["lat"].alias("lat"),
                 j["lon"].alias("lon"), F.explode(j["hourly"]).alias("h"))
    e = e.select("site_id", "issued", "lat", "lon",
                 F.date_trunc("hour", F.timestamp_seconds("h.dt")).alias("hour"), F.col("h.clouds").alias("clouds"))
    e = e.where(F.col("lat").isNotNull() & F.col("hour").isNotNull())
    mid = F.col("hour") + F.expr("INTERVAL 30 MINUTES")
    return e.withColumn("proxy", irradiance_proxy(F.col("lat"), F.col("lon"), mid, F.col("clouds")))


def latest_forecasts(hours: DataFrame) -> DataFrame:
    """For each site and hour, the most recent forecast issued before that hour began."""
    ahead = hours.where(F.col("issued") < F.col("hour"))
    return ahead.groupBy("site_id", "hour").agg(
        F.max_by(F.struct("issued", "clouds", "proxy"), "issued").alias("f")).select(
        "site_id", "hour", "f.issued", "f.clouds", "f.proxy")


def realised_hourly_pv(pv: DataFrame) -> DataFrame:
    """Mean PV power per site and hour, as energy for that hour (Wh)."""
    d = pv.dropDuplicates(["site_id", "seq"])
    return d.groupBy("site_id", F.date_trunc("hour", pv_time()).alias("hour")).agg(
        F.avg("actual_elec_delivered").alias("pv_wh"))


def gains_by_day(latest: DataFrame, realised: DataFrame) -> DataFrame:
    """Least-squares gain through the origin per site and day of issue, from the days before it only.

    Rows without ``site_id`` hold the gain of the whole fleet. A site and day is one
    row of sums, so the running sums pass over days, not readings.
    """
    day = F.col("day")
    sums = [F.sum(F.col("proxy") * F.col("pv_wh")).alias("sxy"), F.sum(F.col("proxy") * F.col("proxy")).alias("sxx")]
    known = latest.join(realised, ["site_id", "hour"]).where("pv_wh is not null").groupBy(
        "site_id", F.to_date("hour").alias("day")).agg(*sums)
    asked = latest.select("site_id", F.to_date("issued").alias("day"), F.lit(0.0).alias("sxy"), F.lit(0.0).alias("sxx"))
    days = known.unionByName(asked).groupBy("site_id", "day").agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"))
    fleet = days.groupBy("day").agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx")).withColumn("site_id", F.lit(None).cast("long"))
    before = Window.partitionBy("site_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    sxy, sxx = F.sum("sxy").over(before), F.sum("sxx").over(before)
    return days.unionByName(fleet).select("site_id", "day", F.when(sxx > 0, sxy / sxx).alias("gain"))


def solar_forecast(weather: DataFrame, pv: DataFrame) -> DataFrame:
    """Forecast PV energy per site and hour from the latest forecast for that hour.

    A prediction uses only yields of days that had ended when its forecast was
    issued. Sites without such history use the fleet's gain; before the fleet
    has any, the prediction is null. The realised energy stands beside it where known.
    """
    latest = latest_forecasts(forecast_hours(weather))
    realised = realised_hourly_pv(pv)
    gains = gains_by_day(latest, realised)
    own = gains.where("site_id is not null").withColumnRenamed("gain", "own_gain")
    fleet = gains.where("site_id is null").select("day", F.col("gain").alias("fleet_gain"))
    predicted = F.col("proxy") * F.coalesce("own_gain", "fleet_gain")
    out = latest.withColumn("day", F.to_date("issued")).join(own, ["site_id", "day"], "left").join(fleet, "day", "left")
    return out.select("site_id", "hour", "issued", "clouds", "proxy", predicted.alias("predicted_wh")).join(
        realised, ["site_id", "hour"], "left")

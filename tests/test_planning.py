"""Planning jobs against reference SQL, plain loops and the accuracy they promise."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, data_dir, duck
from gridlens.operators import planning as P
from gridlens.plans import planning
from gridlens.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_energy_by_hour(spark, sf):
    got = planning.energy_by_hour(spark, data_dir(sf)).toPandas()
    assert_frames_match(got, duck(data_dir(sf), planning.ENERGY_BY_HOUR_SQL), ["site_id", "hour"], atol=1e-7)


def test_battery_replay(spark):
    base = data_dir("odd")
    got = planning.battery_sizing(spark, base, (0.5, 3)).toPandas()
    energy = pd.read_parquet(f"{base}/hourly_energy.parquet").sort_values("seq").drop_duplicates(["site_id", "hour"], keep="last").dropna()
    prices = pd.read_parquet(f"{base}/sites.parquet").set_index("site_id")[["price_import", "price_export"]].fillna(0.0)
    want = []
    for site, hours in energy.sort_values("hour").groupby("site_id"):
        buy, sell = prices.loc[site] if site in prices.index else (0.0, 0.0)
        surplus = ((hours.pv_wh - hours.used_wh) / 1000).tolist()
        before = -sum(x for x in surplus if x < 0) * buy + sum(x for x in surplus if x > 0) * sell
        for capacity in (0.5, 3.0):
            level = drawn = fed = shifted = 0.0
            for x in surplus:
                level, spare = min(capacity, max(0.0, level + x)), level + x
                shifted += max(0.0, -x) - max(0.0, -spare)
                drawn += max(0.0, -spare)
                fed += max(0.0, spare - capacity)
            want.append((site, capacity, drawn, fed, shifted, before - drawn * buy - fed * sell))
    want = pd.DataFrame(want, columns=["site_id", "capacity_kwh", "import_kwh", "export_kwh", "shifted_kwh", "savings"])
    assert_frames_match(got, want, ["site_id", "capacity_kwh"], atol=1e-6)


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_schedule_is_mostly_right(spark, tmp_path, sf):
    plan = planning.charge_schedule(spark, data_dir(sf), report_path=str(tmp_path / "report"))
    assert plan.where("surplus_wh is null or charge is null").count() == 0
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.right_hours > 100 and report.wrong_share <= 0.25, report


def test_schedule_does_not_look_ahead(spark):
    base, cut = data_dir("odd"), "2024-08-10 22:00:00"  # local midnight of 11 August
    energy, forecasts, sites = (read_table(spark, base, t) for t in ("hourly_energy", "hourly_forecasts", "sites"))
    later_energy = energy.withColumns({c: F.when(F.col("hour") >= cut, F.lit(9e4)).otherwise(F.col(c)) for c in ("pv_wh", "used_wh")})
    later_forecasts = forecasts.withColumn("irradiance", F.when(F.col("issued_at") >= cut, F.lit(1e4)).otherwise(F.col("irradiance")))
    a, b = (P.charge_schedule(e, f, sites, "2024-08-01").where("day <= '2024-08-11'") for e, f in
            ((energy, forecasts), (later_energy, later_forecasts)))
    assert a.count() > 100 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_empty_tables(spark, tmp_path):
    for t in ("meter_readings", "pv_readings", "hourly_energy", "hourly_forecasts", "sites"):
        os.makedirs(tmp_path / f"{t}.parquet")
        pq.write_table(spark.createDataFrame([], SCHEMAS[t]).toArrow(), tmp_path / f"{t}.parquet" / "0.parquet")
    for job in (planning.energy_by_hour, planning.battery_sizing, planning.charge_schedule):
        assert job(spark, str(tmp_path)).count() == 0

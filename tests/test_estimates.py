"""Approximate and composite jobs against exact or brute-force versions."""

import math
from collections import Counter
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd

from helpers import assert_frames_match, data_dir, duck
from gridlens.plans import forecast, ingest, profiles
import reference_decoders as ref

BASE = "sf0.01"


def test_telegram_rejects_match_reference(spark):
    base = data_dir("odd")
    got = ingest.telegram_rejects(spark, base).toPandas()
    raw = pd.read_parquet(f"{base}/telegrams.parquet").drop_duplicates("seq")
    tz = ZoneInfo("Europe/Amsterdam")
    raw["day"] = raw.request_time.dt.tz_convert(tz).dt.date
    rejected, captures = Counter(), Counter()
    for r in raw.itertuples():
        captures[(r.site_id, r.day)] += 1
        reason, _, _ = ref.decode_telegram(r.payload)
        if reason:
            rejected[(r.site_id, r.day, reason)] += 1
    want = {(s, d, reason): (n, captures[(s, d)]) for (s, d, reason), n in rejected.items()}
    have = {(r.site_id, r.day, r.reason): (r.rejected, r.captures) for r in got.itertuples()}
    assert have == want and len(got) == len(want)


def test_forecasts_are_issued_before_their_hour(spark):
    out = forecast.solar_forecast(spark, data_dir(BASE))
    assert out.count() > 0 and out.where("issued >= hour").count() == 0


def _smoothed_day(day: pd.DataFrame) -> pd.DataFrame:
    """The smoothed profile of one site and day, from its aligned readings within the meter's span."""
    rows = day.sort_values("time").set_index("time")[["actual_elec_used", "actual_elec_returned", "actual_elec_delivered"]]
    minutes = rows.astype(float).interpolate("linear", limit_direction="forward").bfill().resample("60s").mean()
    power = pd.DataFrame({"from_PV": minutes.actual_elec_delivered / 1000, "from_grid": minutes.actual_elec_used,
                          "to_grid": minutes.actual_elec_returned})
    power["to_consumers"] = power.from_PV + power.from_grid - power.to_grid
    return power.rolling(10).mean().bfill().iloc[::-5].reset_index()


def test_smoothed_profile_matches_pandas(spark):
    base = data_dir(BASE)
    got = profiles.smoothed_profile(spark, base).toPandas()
    meter = pd.read_parquet(f"{base}/meter_readings.parquet").rename(columns={"device_time": "time"})
    pv = pd.read_parquet(f"{base}/pv_readings.parquet")
    pv["time"] = pv.device_time.fillna(pv.system_response_time)
    meter, pv = (x[x.time.notna()].sort_values("seq").drop_duplicates(["site_id", "time"], keep="last") for x in (meter, pv))
    rows = meter.merge(pv, on=["site_id", "time"], how="outer", suffixes=("", "_pv"))
    for frame in (rows, meter):
        frame["day"] = frame.time.dt.tz_convert("Europe/Amsterdam").dt.date
    rows = rows.merge(meter.groupby(["site_id", "day"]).time.agg(["min", "max"]).reset_index(), on=["site_id", "day"])
    rows = rows[(rows.time > rows["min"]) & (rows.time < rows["max"])]
    want = pd.concat([_smoothed_day(g).assign(site_id=site, day=day) for (site, day), g in rows.groupby(["site_id", "day"])])
    assert len(want) > 100
    assert_frames_match(got, want[got.columns], ["site_id", "time"])

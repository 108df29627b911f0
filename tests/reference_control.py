"""Brute-force charge controller over pandas frames, used to check the Spark job."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

DEFAULTS = {"upper_w": 700.0, "deadband_w": 200.0, "charger_w": 1400.0, "dwell_s": 10, "mean_s": 600}


def decide(meter: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    meter = meter.drop_duplicates("seq")
    settings = sites.set_index("site_id")
    out = []
    for site, g in meter.groupby("site_id"):
        cfg = {k: (settings.at[site, k] if site in settings.index and pd.notna(settings.at[site, k]) else v)
               for k, v in DEFAULTS.items()}
        mode = settings.at[site, "charge_mode"] if site in settings.index else None
        us = g.device_time.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        ok = g.actual_elec_returned.notna() & g.actual_elec_used.notna()
        vals = [(u, (Decimal(repr(r)) - Decimal(repr(x))) * 1000)
                for u, r, x, k in zip(us, g.actual_elec_returned, g.actual_elec_used, ok) if k]
        charging, last = False, None
        for t in sorted(set(us)):
            window = [v for u, v in vals if t - int(cfg["mean_s"]) * 1_000_000 <= u <= t]
            s = float(sum(window) / len(window)) if window else None
            if s is not None:
                excess = s + (cfg["charger_w"] if charging else 0.0)
                if last is None or t - last > int(cfg["dwell_s"]) * 1_000_000:
                    if excess > cfg["upper_w"] and not charging:
                        charging, last = True, t
                    elif excess < cfg["upper_w"] - cfg["deadband_w"] and charging:
                        charging, last = False, t
            if mode == "on":
                charging = True
            elif mode == "off":
                charging = False
            out.append((site, t, s, charging))
    return pd.DataFrame(out, columns=["site_id", "t", "surplus_w", "charging"])

"""Comparison helpers: Spark results against DuckDB reference SQL or pandas frames."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sites", "meter_readings", "pv_readings", "weather_log", "telegrams", "inverter_payloads",
          "register_catalogue", "analog_samples", "points", "store_lines"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            s = pd.to_datetime(s)
            if isinstance(s.dtype, pd.DatetimeTZDtype):
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
        elif pd.api.types.is_timedelta64_dtype(s):
            s = s.dt.total_seconds()
        out[c] = s
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual[expected.columns]).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in e.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(y):
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            ok = both_nan | np.isclose(xv, yv, rtol=rtol, atol=atol)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        elif c.endswith("_text") and c != "time_text":
            # Display text of a rounded number may differ at an exact half.
            xv = pd.to_numeric(x, errors="coerce").to_numpy()
            yv = pd.to_numeric(y, errors="coerce").to_numpy()
            bad = np.where(~(np.isclose(xv, yv, atol=0.0100001) | (np.isnan(xv) & np.isnan(yv))))[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches"
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            bad = [i for i in range(len(ys)) if xs.iloc[i] != ys.iloc[i]]
            assert not bad, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"

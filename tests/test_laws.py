"""Round trips, rerun laws, pruning and brute-force checks for jobs without reference SQL."""

import json
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from gridlens.operators import forecast as FC
from gridlens.plans import control, files, rollups
from gridlens.sources import logs as L
from gridlens.sources import stores as ST
from gridlens.sources.tables import METER_COLUMNS, METER_MEASURES, read_table
import reference_control as rc

BASE = "sf0.01"


def _meter(spark, sf=BASE):
    return read_table(spark, data_dir(sf), "meter_readings")


def _same_rows(a: pd.DataFrame, b: pd.DataFrame, key: str = "seq"):
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in b.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(y):
            assert np.allclose(x.astype(float), y.astype(float), equal_nan=True), c
        else:
            assert (x.astype(str) == y.astype(str)).all(), c


def test_csv_log_round_trip(spark, tmp_path):
    meter, out = _meter(spark, "odd"), tmp_path / "csv"
    L.write_csv_log(meter, str(out))
    back = L.read_csv_log(L.csv_log_lines(spark, str(out), "csv/meter")).toPandas()
    back["seq"] = back.seq.astype("int64")
    back["site_id"] = back.site_id.astype("int64")
    want = meter.dropDuplicates(["seq"]).toPandas()
    _same_rows(back[METER_COLUMNS], want[METER_COLUMNS])
    files_on_disk = list(out.glob("site=*/date=*/part=0/*.csv"))
    days = meter.select("site_id", F.to_date("device_time")).distinct().count()
    assert len(files_on_disk) == days
    assert all(f.read_text().splitlines()[0] == ",".join(METER_COLUMNS) for f in files_on_disk)


def test_csv_log_append_skips_header(spark, tmp_path):
    meter = _meter(spark)
    out = str(tmp_path / "csv")
    L.write_csv_log(meter.where("seq % 2 = 0"), out)
    before = {(r.path, r.line_no): r.text for r in L.csv_log_lines(spark, out).collect()}
    L.write_csv_log(meter.where("seq % 2 = 1"), out)
    stored = {(r.path, r.line_no): r.text for r in L.csv_log_lines(spark, out).collect()}
    assert before.items() <= stored.items()
    header = ",".join(METER_COLUMNS)
    assert all((text == header) == (line == 0) for (_, line), text in stored.items())
    assert sum(line > 0 for _, line in stored) == meter.dropDuplicates(["seq"]).count()


def test_document_round_trip(spark):
    meter = _meter(spark, "odd")
    docs = L.document_export(meter)
    lines = docs.select(F.concat(F.lit("json/meter/"), F.col("site_id").cast("string"), F.lit(".jsonl")).alias("path"),
                        F.col("seq").alias("line_no"), F.col("doc").alias("text"))
    back = L.document_import(lines).toPandas()
    assert "_id" not in back.columns
    back["seq"] = back.seq.astype("int64")
    back["site_id"] = back.site_id.astype("int64")
    _same_rows(back[METER_COLUMNS], meter.dropDuplicates(["seq"]).toPandas()[METER_COLUMNS])
    one = json.loads(docs.first().doc)
    assert set(one["device_time"]) == {"$date"} and one["device_time"]["$date"].endswith("+00:00")


def test_points_round_trip(spark):
    meter = _meter(spark)
    pts = ST.wide_to_points(meter, METER_MEASURES)
    wide = ST.points_to_wide(pts, datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 1, tzinfo=timezone.utc),
                             METER_MEASURES)
    distinct = meter.dropDuplicates(["seq"])
    unique_times = distinct.groupBy("site_id", "device_time").count().where("count = 1").drop("count")
    want = distinct.join(unique_times, ["site_id", "device_time"]).select("site_id", F.col("device_time").alias("time"),
                                                                        *METER_MEASURES)
    got = wide.join(unique_times.withColumnRenamed("device_time", "time"), ["site_id", "time"])
    assert got.na.fill(-1e300).exceptAll(want.na.fill(-1e300)).count() == 0


def test_rollup_rerun_adds_nothing(spark, tmp_path):
    target = str(tmp_path / "target")
    base = data_dir(BASE)
    n1 = rollups.roll_up_into(spark, base, "meter_compression", target)
    n2 = rollups.roll_up_into(spark, base, "meter_compression", target)
    assert n1 > 0 and n2 == 0


def test_backfill_converges_to_compression(spark, tmp_path):
    target = str(tmp_path / "target")
    base = data_dir("sf0.001")
    runs = 0
    while rollups.roll_up_into(spark, base, "rollup_backfill", target, budget=40) > 0:
        runs += 1
        assert runs < 500
    got = spark.read.parquet(target)
    want = rollups.meter_compression(spark, base)
    assert got.count() == want.count() == got.select("site_id", "block_start").distinct().count()
    assert got.na.fill(-1e300).exceptAll(want.na.fill(-1e300)).count() == 0


def test_day_store_range_read_prunes(spark, tmp_path):
    path = str(tmp_path / "by-day")
    ST.write_by_day(_meter(spark), path)
    start, stop = datetime(2024, 1, 2, 5, tzinfo=timezone.utc), datetime(2024, 1, 3, 5, tzinfo=timezone.utc)
    got = ST.read_time_range(spark, path, start, stop)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    want = _meter(spark).dropDuplicates(["seq"]).where(F.col("device_time").between(F.lit(start), F.lit(stop)))
    assert got.select(*METER_COLUMNS).exceptAll(want.select(*METER_COLUMNS)).count() == 0
    assert got.count() == want.count()


def test_bucket_store_range_read(spark, tmp_path):
    path = str(tmp_path / "by-bucket")
    ST.write_by_bucket(_meter(spark), path, "actual_elec_used")
    got = ST.read_value_range(spark, path, "actual_elec_used", 0.25, 0.61)
    want = _meter(spark).dropDuplicates(["seq"]).where(F.col("actual_elec_used").between(0.25, 0.61))
    assert got.count() == want.count()
    assert "PartitionFilters" in got._jdf.queryExecution().executedPlan().toString()


def test_files_per_day_do_not_grow_with_tasks(spark, tmp_path):
    rows = spark.range(0, 20000, 1, 16).select(F.col("id").alias("seq"), F.timestamp_seconds(
        F.lit(1704103200) + F.col("id") % 10 * 86400).alias("device_time"))
    ST.write_by_day(rows, str(tmp_path / "few"), keep_copies=True)
    assert len(list((tmp_path / "few").glob("day=*/*.parquet"))) == 10
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10k")
    try:
        ST.write_by_day(rows.withColumn("device_time", F.timestamp_seconds(F.lit(1704103200))), str(tmp_path / "large"),
                        keep_copies=True)
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "large").glob("day=*/*.parquet"))) > 1


def test_purge_keeps_copies(spark, tmp_path):
    meter = _meter(spark, "sf0.001")
    path, start = str(tmp_path / "store"), datetime(2024, 1, 2, 12, tzinfo=timezone.utc)
    ST.write_by_day(meter.unionByName(meter), path, keep_copies=True)
    stop = datetime(2024, 1, 3, 12, tzinfo=timezone.utc)
    assert ST.purge_range(spark, path, start, stop)
    kept = meter.where(~F.col("device_time").between(F.lit(start), F.lit(stop)))
    got = spark.read.parquet(path).select(*METER_COLUMNS)
    want = kept.unionByName(kept).select(*METER_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("killed", [False, True])
def test_purge_that_fails_halfway_leaves_every_row(spark, tmp_path, monkeypatch, killed):
    """The second replaced day fails; if the process dies there, the next purge puts the old days back."""
    path, meter = str(tmp_path / "store"), _meter(spark)
    ST.write_by_day(meter, path)
    before = spark.read.parquet(path).toPandas()
    span = datetime(2024, 1, 2, tzinfo=timezone.utc), datetime(2024, 1, 5, 12, tzinfo=timezone.utc)
    moved, move = [], ST.move_folder

    def failing(spark, source, target):
        moved.append(source)
        if len(moved) == 4 or killed and len(moved) > 4:
            raise OSError("disk gone")
        move(spark, source, target)

    monkeypatch.setattr(ST, "move_folder", failing)
    with pytest.raises(OSError):
        ST.purge_range(spark, path, *span)
    monkeypatch.setattr(ST, "move_folder", move)
    if killed:
        assert ST.undo_unfinished_purge(spark, path)
    _same_rows(spark.read.parquet(path).toPandas(), before)
    assert ST.purge_range(spark, path, *span)
    assert spark.read.parquet(path).where(F.col("device_time").between(*map(F.lit, span))).count() == 0
    assert not ST.undo_unfinished_purge(spark, path)


def test_purge_leaves_emptied_days_empty(spark, tmp_path):
    path = str(tmp_path / "store")
    meter = _meter(spark)
    ST.write_by_day(meter, path)
    start, stop = datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 3, 12, tzinfo=timezone.utc)
    touched = ST.purge_range(spark, path, start, stop)
    assert touched
    store = spark.read.parquet(path)
    assert store.where(F.col("device_time").between(F.lit(start), F.lit(stop))).count() == 0
    kept = meter.dropDuplicates(["seq"]).where(~F.col("device_time").between(F.lit(start), F.lit(stop)))
    assert store.count() == kept.count()


def test_append_checked_rejects_leave_target(spark, tmp_path):
    path = str(tmp_path / "t")
    meter = _meter(spark, "sf0.001")
    assert ST.append_checked(spark, meter, path)[0]
    before = spark.read.parquet(path).count()
    ok, n, diff = ST.append_checked(spark, meter.drop("gas_used"), path)
    assert not ok and n == 0 and "gas_used" in diff
    assert spark.read.parquet(path).count() == before


@pytest.mark.parametrize("segment_seconds", [60, 86_400])
def test_dedup_tolerance_matches_brute_force(spark, segment_seconds):
    from gridlens.operators.sequences import dedup_tolerance
    meter = read_table(spark, data_dir("odd"), "meter_readings")
    got = sorted(r.seq for r in dedup_tolerance(meter, 5.0, segment_seconds).select("seq").collect())
    m = pd.read_parquet(f"{data_dir('odd')}/meter_readings.parquet").drop_duplicates("seq").sort_values("seq")
    us = m.device_time.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")
    kept_by_site, want = {}, []
    for seq, site, u in zip(m.seq, m.site_id, us):
        kept = kept_by_site.setdefault(site, [])
        if all(abs(u - k) > 5_000_000 for k in kept):
            kept.append(u)
            want.append(seq)
    assert got == sorted(want)


@pytest.mark.parametrize("late", [0, 12])
def test_dedup_tolerance_over_unbroken_readings(spark, late):
    """Readings without a pause longer than the resolution: every segment depends on the one before it, or after it."""
    from gridlens.operators.sequences import dedup_tolerance
    rng = np.random.default_rng(late)
    rows, want = [], []
    for site in (1, 2, 3):
        times = np.cumsum(rng.integers(1, 4, 400)) if site > 1 else np.arange(400)
        arrived = times[np.argsort(np.arange(400) + rng.integers(0, late + 1, 400), kind="stable")].tolist()
        kept = []
        for i, t in enumerate(arrived):
            rows.append((site * 1000 + i, site, t))
            if all(abs(t - k) > 5 for k in kept):
                kept.append(t)
                want.append(site * 1000 + i)
    meter = spark.createDataFrame(rows + rows[:50], "seq long, site_id long, t long").withColumn("device_time", F.timestamp_seconds("t"))
    meter = _meter(spark, "sf0.001").limit(0).unionByName(meter.drop("t"), allowMissingColumns=True)
    for width in (6, 20, 90):
        assert sorted(r.seq for r in dedup_tolerance(meter, 5.0, width).select("seq").collect()) == sorted(want)


def test_charge_control_matches_brute_force(spark):
    base = data_dir("odd")
    got = control.charge_control(spark, base).toPandas()
    want = rc.decide(pd.read_parquet(f"{base}/meter_readings.parquet"), pd.read_parquet(f"{base}/sites.parquet"))
    got["t"] = got.time.astype("datetime64[us]").astype("int64")
    m = got.merge(want, on=["site_id", "t"], how="outer", suffixes=("", "_e"), indicator=True)
    assert (m._merge == "both").all()
    assert (m.charging == m.charging_e).all()
    assert np.allclose(m.surplus_w.astype(float), m.surplus_w_e.astype(float), equal_nan=True)


def test_charging_hours_total_matches_decisions(spark):
    base = data_dir(BASE)
    d = control.charge_control(spark, base).toPandas().sort_values(["site_id", "time"])
    on = 0.0
    for _, g in d.groupby("site_id"):
        t = g.time.astype("datetime64[us]").astype("int64").to_numpy()
        on += float(((t[1:] - t[:-1]) * g.charging.to_numpy()[:-1]).sum()) / 1e6
    hours = control.charging_hours(spark, base).toPandas()
    assert abs(hours.on_seconds.sum() - on) < 1e-6


def test_solar_forecast_beats_mean_and_knows_no_future(spark):
    base = data_dir("sf0.1")
    weather, pv = read_table(spark, base, "weather_log"), read_table(spark, base, "pv_readings")
    got = FC.solar_forecast(weather, pv).toPandas()
    test = got[got.pv_wh.notna() & got.predicted_wh.notna()]
    mean_err = ((test.pv_wh.mean() - test.pv_wh) ** 2).mean()
    assert len(test) > 5 and ((test.predicted_wh - test.pv_wh) ** 2).mean() < mean_err
    # Yields from the middle day on are changed; what was predicted until then stays.
    cut = got.issued.sort_values().iloc[len(got) // 2].floor("D")
    changed = pv.withColumn("actual_elec_delivered", F.when(F.coalesce("device_time", "system_response_time") < F.lit(cut), F.col(
        "actual_elec_delivered")).otherwise(7.0))
    again = FC.solar_forecast(weather, changed).toPandas()
    both = got.merge(again, on=["site_id", "hour"])
    early = both[both.issued_x < cut + pd.Timedelta(days=1)]
    assert len(both) == len(got) and early.predicted_wh_x.notna().any()
    assert np.allclose(early.predicted_wh_x, early.predicted_wh_y, equal_nan=True)
    assert not np.allclose(both.predicted_wh_x, both.predicted_wh_y, equal_nan=True)


def test_feed_messages_match_pandas(spark):
    base = data_dir("odd")
    msgs = ST.feed_messages(read_table(spark, base, "meter_readings"), METER_MEASURES).toPandas()
    m = pd.read_parquet(f"{base}/meter_readings.parquet").drop_duplicates("seq")
    m["hour"] = m.system_time.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    assert len(msgs) == m.groupby(["site_id", "hour"]).ngroups
    got = {(r.site_id, pd.Timestamp(r.hour)): r for r in msgs.itertuples()}
    for (site, hour), g in m.groupby(["site_id", "hour"]):
        r = got[(site, hour)]
        assert r.topic == f"meter/{site}" and r.n_rows == len(g)
        payload = json.loads(r.payload)
        g = g.sort_values(["device_time", "seq"])
        ms = (g.device_time.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64") // 1000)
        assert [p["time"] for p in payload] == ms.tolist()
        for col in METER_MEASURES:
            want = [None if pd.isna(v) else float(v) for v in g[col]]
            assert [p[col] for p in payload] == want


def _py_timestamp(text):
    from datetime import datetime as dt
    t = dt.fromisoformat(text.replace("Z", "+00:00"))
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_read_csv_log_matches_python(spark):
    import re
    base = data_dir("odd")
    got = files.read_csv_log(spark, base).toPandas().set_index(["path", "line_no"]).sort_index()
    lines = pd.read_parquet(f"{base}/store_lines.parquet")
    lines = lines[lines.path.str.startswith("csv/")]
    header = {r.path: r.text.split(",") for r in lines[lines.line_no == 0].itertuples()}
    recs = lines[lines.line_no > 0]
    assert len(got) == len(recs)
    for r in recs.itertuples():
        cells = dict(zip(header[r.path], r.text.split(",")))
        g = got.loc[(r.path, r.line_no)]
        assert g.store == r.path.split("/")[1]
        a, b, c, d, e, f = (cells.get(k) or None for k in "abcdef")
        assert (pd.isna(g.a) and a is None) or pd.Timestamp(g.a).to_pydatetime() == _py_timestamp(a)
        assert (pd.isna(g.b) and b is None) or str(g.b) == b
        assert (g.d is None and d is None) or g.d == d
        assert (pd.isna(g.e) and e is None) or g.e == float(e)
        assert (pd.isna(g.f) and f is None) or abs(g.f.total_seconds() - float(re.sub("s$", "", f))) < 1e-6


def test_document_import_matches_python(spark):
    import re
    base = data_dir("odd")
    got = files.document_import(spark, base).toPandas().set_index(["path", "line_no"]).sort_index()
    lines = pd.read_parquet(f"{base}/store_lines.parquet")
    lines = lines[lines.path.str.startswith("json/")]
    assert len(got) == len(lines)
    for r in lines.itertuples():
        doc = json.loads(r.text)
        g = got.loc[(r.path, r.line_no)]
        for k in "ac":
            v = doc.get(k)
            assert (v is None and pd.isna(g[k])) or pd.Timestamp(g[k]).to_pydatetime() == _py_timestamp(v["$date"])
        b = doc.get("b")
        assert (b is None and pd.isna(g.b)) or str(g.b) == b["$date"][:10]
        assert (doc.get("d") is None and g.d is None) or g.d == doc.get("d")
        assert (doc.get("e") is None and pd.isna(g.e)) or g.e == float(doc["e"])
        f = doc.get("f")
        assert (f is None and pd.isna(g.f)) or abs(g.f.total_seconds() - float(re.sub("s$", "", f))) < 1e-6

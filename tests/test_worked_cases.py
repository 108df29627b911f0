"""Small hand-worked cases, built row by row, with edge cases the datasets may not contain.

All readings, sites and prices here are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

import pytest

from gridlens.functions.timefn import day_slices
from gridlens.operators import rollup as R
from gridlens.operators import sequences as Q
from gridlens.sources.stores import value_bucket
from gridlens.sources.tables import SCHEMAS

UTC = timezone.utc
T0 = datetime(2024, 1, 10, 0, 0, tzinfo=UTC)  # a block edge (grid origin plus whole blocks)


def meter_rows(spark, rows):
    """rows: (seq, site, time, {measure: value})."""
    schema = SCHEMAS["meter_readings"]
    data = []
    for seq, site, t, vals in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update(seq=seq, site_id=site, device_time=t, system_time=t, **vals)
        data.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def pv_rows(spark, rows):
    schema = SCHEMAS["pv_readings"]
    data = []
    for seq, site, t, vals in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update(seq=seq, site_id=site, device_time=t, system_request_time=t, system_response_time=t, **vals)
        data.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def slices_of(spark, ts):
    df = spark.createDataFrame([(ts,)], "t timestamp")
    return sorted(str(d) for d in df.select(day_slices("t").alias("d")).first().d)


def test_day_slice_bounds(spark):
    assert slices_of(spark, datetime(2024, 1, 4, 22, 58, tzinfo=UTC)) == ["2024-01-04", "2024-01-05"]
    assert slices_of(spark, datetime(2024, 1, 4, 22, 57, 59, tzinfo=UTC)) == ["2024-01-04"]
    assert slices_of(spark, datetime(2024, 1, 5, 22, 58, tzinfo=UTC)) == ["2024-01-05", "2024-01-06"]


def test_day_slice_clock_changes(spark):
    # Spring: the 31 March slice ends 22:58 UTC, the 1 April slice starts 21:58 UTC (an hour of overlap).
    assert slices_of(spark, datetime(2024, 3, 31, 22, 30, tzinfo=UTC)) == ["2024-03-31", "2024-04-01"]
    assert slices_of(spark, datetime(2024, 3, 31, 22, 59, tzinfo=UTC)) == ["2024-04-01"]
    # Autumn: the 27 October slice ends 21:58 UTC and the next starts 22:58 UTC (an hour in no slice).
    assert slices_of(spark, datetime(2024, 10, 27, 22, 30, tzinfo=UTC)) == []
    assert slices_of(spark, datetime(2024, 10, 27, 21, 58, tzinfo=UTC)) == ["2024-10-27"]


def test_edge_readings_first_stored_wins_both_ways(spark):
    df = meter_rows(spark, [(1, 7, T0, {"gas_used": 1.0}), (2, 7, T0 + timedelta(seconds=1), {"gas_used": 2.0}),
                            (3, 7, T0 + timedelta(seconds=1), {"gas_used": 3.0})])
    got = {r.edge: r.seq for r in Q.edge_readings(df).collect()}
    assert got == {"first": 1, "last": 2}


def _minutes(values):
    return [(i + 1, 1, T0 + timedelta(minutes=m), {"gas_used": float(v)}) for i, (m, v) in enumerate(values)]


def test_block_means_and_deltas(spark):
    df = meter_rows(spark, _minutes([(0, 10), (4, 12), (10, 17), (15, 21)]))
    as_of = T0 + timedelta(hours=1)
    means = {r.time.minute: r.gas_used for r in R.block_means(df, None, ["gas_used"], "device_time", as_of).collect()}
    deltas = {r.time.minute: r.gas_used for r in R.block_deltas(df, None, ["gas_used"], "device_time", as_of).collect()}
    assert means == {5: 13.0, 15: 19.0}
    assert deltas == {5: 7.0, 15: 4.0}


def test_block_delta_counter_reset(spark):
    df = meter_rows(spark, _minutes([(1, 100), (9, 3), (12, 8)]))
    got = {r.time.minute: r.gas_used
           for r in R.block_deltas(df, None, ["gas_used"], "device_time", T0 + timedelta(hours=1)).collect()}
    assert got == {5: -97.0, 15: 0.0}


def test_block_grid_stops_before_as_of(spark):
    df = meter_rows(spark, _minutes([(3, 1.0)]))
    got = R.block_coverage(df, None, "device_time", T0 + timedelta(minutes=30)).orderBy("block_start").collect()
    assert [(r.block_start.minute, r.block_end.minute, r.status) for r in got] == [(0, 10, "todo"), (10, 20, "faulty")]


def test_rerun_and_target_skip(spark):
    df = meter_rows(spark, _minutes([(0, 10), (4, 12), (10, 17), (15, 21)]))
    as_of = T0 + timedelta(hours=1)
    first = R.block_means(df, None, ["gas_used"], "device_time", as_of)
    assert R.block_means(df, first, ["gas_used"], "device_time", as_of).count() == 0


def test_interpolate_rows_and_fills(spark):
    vals = [None, 1.0, None, 5.0, None]
    rows = [(i + 1, 1, T0 + timedelta(seconds=s), {"gas_used": v}) for i, (s, v) in enumerate(zip([0, 10, 20, 50, 60], vals))]
    got = [r.gas_used for r in Q.interpolate_rows(meter_rows(spark, rows)).orderBy("seq").collect()]
    assert got == [None, 1.0, 3.0, 5.0, 5.0]


def test_rolling_mean_back_fills(spark):
    rows = [(i + 1, 1, T0 + timedelta(seconds=i), {"actual_elec_used": float(i + 1)}) for i in range(5)]
    got = [r.actual_elec_used for r in Q.rolling_mean(meter_rows(spark, rows), n=3, rows_per_chunk=3).orderBy("seq").collect()]
    assert got == [2.0, 2.0, 2.0, 3.0, 4.0]


def test_decimate_counts_from_newest(spark):
    rows = [(i + 1, 1, T0 + timedelta(seconds=i), {}) for i in range(12)]
    assert [r.seq for r in Q.decimate(meter_rows(spark, rows), 5).orderBy("seq").collect()] == [2, 7, 12]


@pytest.mark.parametrize("order,kept", [([0, 4, 8, 12], [0, 8]), ([4, 0, 8, 12], [4, 12])])
def test_dedup_tolerance_greedy(spark, order, kept):
    rows = [(i + 1, 1, T0 + timedelta(seconds=s), {}) for i, s in enumerate(order)]
    got = sorted(int((r.device_time - T0.replace(tzinfo=None)).total_seconds())
                 for r in Q.dedup_tolerance(meter_rows(spark, rows), 5).collect())
    assert got == kept


def test_gas_graph_rate(spark):
    from gridlens.operators.profiles import gas_graph
    rows = [(1, 1, T0 + timedelta(hours=12), {"gas_used": 100.0}),
            (2, 1, T0 + timedelta(hours=12, minutes=30), {"gas_used": 100.5})]
    got = gas_graph(meter_rows(spark, rows)).collect()
    assert len(got) == 1 and got[0].gas_kw == pytest.approx(11.6)


def test_value_buckets_truncate_toward_zero(spark):
    df = spark.createDataFrame([(0.05,), (0.37,), (-0.15,), (None,)], "x double")
    assert [r.b for r in df.select(value_bucket("x").alias("b")).collect()] == [0, 3, -1, None]


def test_time_range_is_closed_and_bounds_optional(spark):
    from gridlens.operators.align import time_range
    df = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "x long")
    assert [r.x for r in time_range(df, "x", 2, 3).orderBy("x").collect()] == [2, 3]
    assert [r.x for r in time_range(df, "x", None, 2).orderBy("x").collect()] == [1, 2]


def test_align_series_suffixes_clashes(spark):
    from gridlens.operators.align import align_series
    a = spark.createDataFrame([(1, 10, 1.0), (1, 20, 2.0)], "site_id long, t long, v double")
    b = spark.createDataFrame([(1, 20, 5.0), (1, 30, 6.0)], "site_id long, t long, v double")
    got = {r.t: (r.v_1, r.v_2) for r in align_series([a, b], ["site_id"], "t").collect()}
    assert got == {10: (1.0, None), 20: (2.0, 5.0), 30: (None, 6.0)}

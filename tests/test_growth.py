"""Jobs whose tasks must not outgrow their readings: what they return, and what they pass through a shuffle."""

from datetime import datetime, timedelta, timezone

import pytest

from gridlens.operators import rollup, sequences
from gridlens.sources.tables import METER_MEASURES, SCHEMAS

T0 = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def meter(spark, rows):
    """Readings of site 1 from (seq, hours after T0, gas counter)."""
    at = {seq: T0 + timedelta(hours=hours) for seq, hours, _ in rows}
    return spark.createDataFrame([(seq, 1, at[seq], at[seq], *[None] * (len(METER_MEASURES) - 1), gas) for seq, _, gas in rows],
                                 SCHEMAS["meter_readings"])


def steps_above(df, name):
    """For each step of the plan called ``name``, the steps that its rows pass later."""
    found, path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        text = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(text)
        path = [(d, t) for d, t in path if d < depth]
        if text.startswith(name):
            found.append([t for _, t in path])
        path.append((depth, text))
    return found


def test_counter_drops_compares_with_the_last_known_value_of_any_day(spark):
    rows = [(1, 0, 9.0), (2, 1, None), (3, 60, None), (4, 61, 5.0), (4, 61, 5.0), (5, 62, 4.0), (6, 63, 4.0)]
    pv = spark.createDataFrame([], SCHEMAS["pv_readings"])
    drops = sequences.counter_drops(meter(spark, rows), pv)
    assert sorted((r.seq, r.counter, r.previous_value, r.value) for r in drops.collect()) == [
        (4, "gas_used", 9.0, 5.0), (5, "gas_used", 5.0, 4.0)]
    assert {r.seq: r.previous_time for r in drops.collect()}[4].timestamp() == T0.timestamp()


def test_counter_drops_shuffles_readings_not_single_counters(spark):
    pv = spark.createDataFrame([], SCHEMAS["pv_readings"])
    drops = sequences.counter_drops(meter(spark, [(1, 0, 9.0)]), pv)
    above = steps_above(drops, "Generate")
    assert above and not any(step.startswith("Exchange") for steps in above for step in steps)


def test_interpolate_rows_counts_places_across_days(spark):
    rows = [(1, 0, None), (2, 1, 1.0), (2, 1, 1.0), (3, 30, None), (4, 31, None), (5, 60, None), (6, 90, 9.0), (7, 120, None)]
    found = sequences.interpolate_rows(meter(spark, rows))
    assert [r.gas_used for r in found.orderBy("seq").collect()] == [None, 1.0, 3.0, 5.0, 7.0, 9.0, 9.0]


def test_interpolate_rows_joins_its_readings_once(spark):
    plan = sequences.interpolate_rows(meter(spark, [(1, 0, 9.0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


@pytest.mark.parametrize("first_minute", [0, 3])
def test_block_coverage_shuffles_readings_not_the_grid(spark, first_minute):
    rows = meter(spark, [(1, first_minute / 60, 1.0), (2, 0.75, 2.0), (2, 0.75, 2.0)])
    target = spark.createDataFrame([(1, T0 + timedelta(minutes=45))], "site_id long, time timestamp")
    found = rollup.block_coverage(rows, target, "device_time", T0 + timedelta(minutes=61))
    assert [(r.source_rows, r.status) for r in found.orderBy("block_start").collect()] == [
        (1, "todo"), (0, "faulty"), (0, "faulty"), (0, "faulty"), (1, "closed"), (0, "faulty")]
    grids = steps_above(found, "Generate explode(sequence")
    assert grids and not any(step.startswith("Exchange") for steps in grids for step in steps)

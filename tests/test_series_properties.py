"""Chunked series helpers equal whole-site pandas computations, on random series with tiny chunks."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.functions import series as S

ROW = st.tuples(st.integers(1, 2), st.integers(0, 120), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)))


def _frame(spark, rows, chunk_seconds):
    data = [(site, i + 1, pd.Timestamp(1_704_067_200 + t, unit="s").to_pydatetime(), v)
            for i, (site, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "site_id long, seq long, t timestamp, v double")
    return S.with_chunk(df, "t", chunk_seconds * 1_000_000), pd.DataFrame(data, columns=["site_id", "seq", "t", "v"])


def _order():
    return [F.col("t"), F.col("seq")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), chunk=st.sampled_from([1, 7, 30]))
def test_previous_values_and_row_numbers(spark, rows, chunk):
    df, pdf = _frame(spark, rows, chunk)
    got = S.global_row_numbers(S.previous_values(df, ["site_id"], _order(), ["v", "seq"]), ["site_id"], _order(),
                               "_rn", total="_n").toPandas().set_index("seq").sort_index()
    pdf = pdf.sort_values(["site_id", "t", "seq"])
    pdf["rn"] = pdf.groupby("site_id").cumcount() + 1
    pdf["n"] = pdf.groupby("site_id").seq.transform("size")
    pdf["prev_seq"] = pdf.groupby("site_id").seq.shift()
    pdf = pdf.set_index("seq").sort_index()
    assert (got._rn == pdf.rn).all() and (got._n == pdf.n).all()
    assert got.prev_seq.fillna(-1).astype(int).equals(pdf.prev_seq.fillna(-1).astype(int))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), chunk=st.sampled_from([1, 7, 30]))
def test_fill_linear_matches_pandas_index_interpolation(spark, rows, chunk):
    df, pdf = _frame(spark, rows, chunk)
    df = df.withColumn("x", F.unix_micros("t").cast("double"))
    got = S.fill_linear(df, ["site_id"], _order(), "x", ["v"], leading="first", trailing="last").toPandas()
    got = got.set_index("seq").sort_index().v
    want = []
    for _, g in pdf.sort_values(["t", "seq"]).groupby("site_id"):
        x = g.t.astype("datetime64[us]").astype("int64").astype(float).to_numpy()
        v = g.v.to_numpy(dtype=float)
        out = v.copy()
        known = ~np.isnan(v)
        for i in np.flatnonzero(~known):
            before = [j for j in np.flatnonzero(known) if j < i]
            after = [j for j in np.flatnonzero(known) if j > i]
            if before and after:
                b, a = before[-1], after[0]
                out[i] = v[b] if x[a] == x[b] else v[b] + (v[a] - v[b]) * (x[i] - x[b]) / (x[a] - x[b])
            elif before:
                out[i] = v[before[-1]]
            elif after:
                out[i] = v[after[0]]
        want.append(pd.Series(out, index=g.seq))
    want = pd.concat(want).sort_index()
    assert np.allclose(got.to_numpy(dtype=float), want.to_numpy(), equal_nan=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), chunk=st.sampled_from([1, 7, 30]))
def test_running_totals_and_backward_fill(spark, rows, chunk):
    df, pdf = _frame(spark, rows, chunk)
    df = df.withColumn("one", F.lit(1))
    got = S.fill_backward(S.running_totals(df, ["site_id"], _order(), {"one": "cum"}), ["site_id"], _order(), ["v"])
    got = got.toPandas().set_index("seq").sort_index()
    pdf = pdf.sort_values(["site_id", "t", "seq"])
    pdf["cum"] = pdf.groupby("site_id").cumcount() + 1
    pdf["bf"] = pdf.groupby("site_id").v.bfill()
    pdf = pdf.set_index("seq").sort_index()
    assert (got.cum == pdf.cum).all()
    assert np.allclose(got.v.to_numpy(dtype=float), pdf.bf.to_numpy(dtype=float), equal_nan=True)

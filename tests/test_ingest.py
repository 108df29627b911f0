import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from helpers import data_dir
from gridlens.plans import ingest
from gridlens.sources.tables import read_table
import reference_decoders as ref


def test_meter_logger_is_exactly_once_across_restarts(spark, tmp_path):
    base = data_dir("sf0.01")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ingest.start_logger(spark, base, "meter", out, ckpt).awaitTermination()
    first = spark.read.parquet(f"{out}/meter").count()
    # A restart from the checkpoint finds no new input.
    ingest.start_logger(spark, base, "meter", out, ckpt).awaitTermination()
    # A fresh checkpoint replays everything; stored captures are skipped.
    ingest.start_logger(spark, base, "meter", out, str(tmp_path / "ckpt2")).awaitTermination()
    meter = spark.read.parquet(f"{out}/meter")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert meter.count() == first == meter.select("seq").distinct().count()
    distinct = pd.read_parquet(f"{base}/telegrams.parquet").seq.nunique()
    assert first + quarantine.count() == distinct
    assert quarantine.where("reason IS NULL").count() == 0


def test_logger_goes_on_with_new_files(spark, tmp_path):
    """Captures arrive in three parts, one file a batch; some come again. Each is stored once, as if read at once."""
    raw = pq.read_table(f"{data_dir('odd')}/telegrams.parquet")
    folder, out, seen = tmp_path / "data" / "telegrams.parquet", str(tmp_path / "out"), []
    folder.mkdir(parents=True)
    pq.write_table(pq.read_table(f"{data_dir('odd')}/register_catalogue.parquet"), tmp_path / "data" / "register_catalogue.parquet")
    third = raw.num_rows // 3
    for run, parts in enumerate([[(0, third)], [(third - 50, third), (2 * third - 50, raw.num_rows - 2 * third + 50)]]):
        for i, (start, n) in enumerate(parts):
            pq.write_table(raw.slice(start, n), folder / f"part-{run}-{i}.parquet")
        ingest.start_logger(spark, str(tmp_path / "data"), "meter", out, str(tmp_path / "checkpoint"),
                            max_files_per_trigger=1).awaitTermination()
        seen.append(spark.read.parquet(f"{out}/batches").count())
    want = {r.seq for r in ingest.meter_logging(spark, data_dir("odd")).select("seq").collect()}
    got = [r.seq for r in spark.read.parquet(f"{out}/meter").select("seq").collect()]
    assert seen == [1, 3] and len(got) == len(set(got)) and set(got) == want

"""Log import, checked append and block coverage on made-up odd input."""

from datetime import datetime, timezone

from gridlens.operators.rollup import block_coverage
from gridlens.session import new_work_dir
from gridlens.sources.logs import document_import, read_csv_log
from gridlens.sources.stores import append_checked


def test_stores_with_different_columns_and_short_lines(spark):
    lines = spark.createDataFrame([
        ("csv/one/1.csv", 0, "a,e"), ("csv/one/1.csv", 1, "2024-01-02T03:04:05+00:00,0.5"), ("csv/one/1.csv", 2, "2024-01-02T03:04:06+00:00"),
        ("csv/two/1.csv", 0, "e,g"), ("csv/two/1.csv", 1, "0.25,"), ("csv/two/1.csv", 2, "0.75,text,more"),
    ], "path string, line_no long, text string")
    log = read_csv_log(lines)
    assert dict(log.dtypes) | {"a": "timestamp", "e": "double", "g": "string"} == dict(log.dtypes)
    assert {r.e for r in log.collect()} == {0.5, None, 0.25, 0.75}


def test_documents_of_which_one_store_lacks_a_field(spark):
    lines = spark.createDataFrame([
        ("json/one/1.jsonl", 0, '{"a": {"$date": "2024-01-02T03:04:05Z"}}'), ("json/two/1.jsonl", 0, '{"e": 1.5}'),
    ], "path string, line_no long, text string")
    types = dict(document_import(lines).dtypes)
    assert types["a"] == "timestamp" and types["e"] == "double"


def test_table_without_rows_accepts_any_batch(spark):
    path = new_work_dir(spark, "test")
    spark.createDataFrame([], "a long").write.parquet(path)
    batch = spark.createDataFrame([(1, "x")], "a long, b string")
    assert append_checked(spark, batch, path) == (True, 1, "")
    assert append_checked(spark, batch.select("a"), path)[0] is False
    assert spark.read.parquet(path).collect() == batch.collect()


def test_site_that_starts_after_the_report_has_no_blocks(spark):
    rows = spark.createDataFrame([
        (1, 1, datetime(2024, 1, 1, 10, 3, tzinfo=timezone.utc)), (2, 2, datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)),
    ], "seq long, site_id long, device_time timestamp")
    found = block_coverage(rows, None, "device_time", datetime(2024, 1, 1, 11, 0, tzinfo=timezone.utc)).collect()
    assert {r.site_id for r in found} == {1}

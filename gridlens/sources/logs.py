"""CSV and document-store logs held as lines: typed import with inference, and export.

Log files arrive as rows of (path, line_no, text). A store is the second
segment of the path; all of a store's files are read together. Column types
are inferred per store and column from every non-null value, in the order
float, date, duration, timestamp, string. The inference is one aggregate;
only its small result (stores x columns) reaches the Spark driver to fix the
output schema, as schema inference always does.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.timefn import micros
from gridlens.session import new_work_dir
from gridlens.sources.stores import gathered

DURATION_PATTERN = r"^-?[0-9]+(\.[0-9]+)?s$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TYPE_ORDER = ["double", "date", "duration", "timestamp", "string"]


def seconds_to_duration(seconds: Column) -> Column:
    """Seconds (possibly negative, fractional) as a day-to-second interval."""
    return seconds * F.expr("INTERVAL '1' SECOND")


def _reads_as(cell: Column, kind: str) -> Column:
    if kind == "double":
        return cell.try_cast("double").isNotNull()
    if kind == "date":
        return cell.rlike(DATE_PATTERN) & F.try_to_date(cell, "yyyy-MM-dd").isNotNull()
    if kind == "duration":
        return cell.rlike(DURATION_PATTERN)
    if kind == "timestamp":
        return cell.try_cast("timestamp").isNotNull()
    return F.lit(True)


def _convert(cell: Column, kind: str) -> Column:
    if kind == "double":
        return cell.try_cast("double")
    if kind == "date":
        return F.try_to_date(cell, "yyyy-MM-dd")
    if kind == "duration":
        return seconds_to_duration(F.regexp_replace(cell, "s$", "").try_cast("double"))
    if kind == "timestamp":
        return cell.try_cast("timestamp")
    return cell


def _store(path: Column) -> Column:
    return F.split(path, "/").getItem(1)


def _pick_types(inferred: DataFrame, columns: list[str]) -> dict[str, str]:
    """Per column, the inferred type shared by every store that has a value in it (string when they disagree)."""
    rows = inferred.collect()
    out = {}
    for c in columns:
        kinds = set()
        for r in rows:
            if not r[f"{c}__any"]:
                continue
            kinds.add(next((k for k in TYPE_ORDER[:-1] if r[f"{c}__{k}"] is not False), "string"))
        out[c] = TYPE_ORDER[0] if not kinds else kinds.pop() if len(kinds) == 1 else "string"
    return out


def read_csv_log(lines: DataFrame, prefix: str = "csv/") -> DataFrame:
    """Headered CSV log lines to typed rows (store, path, line_no, one column per header field).

    Cells that a short line lacks are null; cells beyond the header are left out.
    """
    csv = lines.where(F.col("path").startswith(prefix))
    headers = csv.where(F.col("line_no") == 0).select("path", F.split("text", ",").alias("_header"))
    names = sorted({n for r in headers.select(F.explode("_header")).distinct().collect() for n in r})
    records = (csv.where(F.col("line_no") > 0).join(headers, "path")
               .select(_store(F.col("path")).alias("store"), "path", "line_no",
                       "_header", F.split("text", ",", -1).alias("_values"))
               .withColumn("_cells", F.map_from_arrays("_header", F.transform(
                   "_header", lambda _, i: F.get("_values", i)))))
    cells = records.select("store", "path", "line_no", *[
        F.when(F.element_at("_cells", F.lit(n)) != "", F.element_at("_cells", F.lit(n))).alias(n) for n in names])
    checks = [F.bool_and(F.col(n).isNull() | _reads_as(F.col(n), k)).alias(f"{n}__{k}")
              for n in names for k in TYPE_ORDER[:-1]]
    checks += [F.bool_or(F.col(n).isNotNull()).alias(f"{n}__any") for n in names]
    kinds = _pick_types(cells.groupBy("store").agg(*checks), names) if names else {}
    return cells.select("store", "path", "line_no", *[_convert(F.col(n), kinds[n]).alias(n) for n in names])


def _variant_kind(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull() | (schema == "VOID"), None)
            .when(schema.startswith("OBJECT<`$date`"), "wrapped")
            .when(schema == "STRING", "string")
            .when(schema.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), "double")
            .otherwise("other"))


def document_import(lines: DataFrame, prefix: str = "json/") -> DataFrame:
    """Document-store dump lines to typed rows (store, path, line_no, one column per field).

    ``{"$date": text}`` is a UTC timestamp, or a date when every value of that
    field in the store is at midnight UTC; text that is a number followed by
    ``s`` is a duration; other text stays text; numbers are doubles; ``_id``
    is dropped and a missing field is null.
    """
    docs = (lines.where(F.col("path").startswith(prefix))
            .select(_store(F.col("path")).alias("store"), "path", "line_no",
                    F.try_parse_json("text").alias("_doc")))
    names = sorted(r[0] for r in docs.select(F.explode(F.json_object_keys(F.to_json("_doc")))).distinct().collect()
                   if r[0] != "_id")
    fields = docs.select("store", "path", "line_no", *[
        F.try_variant_get("_doc", f"$['{n}']", "variant").alias(n) for n in names])
    parts = []
    for n in names:
        v = F.col(n)
        parts += [_variant_kind(v).alias(f"{n}__kind"),
                  F.try_variant_get(v, "$['$date']", "string").try_cast("timestamp").alias(f"{n}__ts"),
                  F.try_variant_get(v, "$", "string").alias(f"{n}__text"),
                  F.try_variant_get(v, "$", "double").alias(f"{n}__num")]
    typed = fields.select("store", "path", "line_no", *parts)
    checks = []
    for n in names:
        kind, ts, text = F.col(f"{n}__kind"), F.col(f"{n}__ts"), F.col(f"{n}__text")
        checks += [
            F.bool_and(kind.isNull() | (kind == "double")).alias(f"{n}__double"),
            F.bool_and(kind.isNull() | ((kind == "wrapped") & (micros(ts) % F.lit(86_400_000_000) == 0))).alias(
                f"{n}__date"),
            F.bool_and(kind.isNull() | ((kind == "string") & text.rlike(DURATION_PATTERN))).alias(f"{n}__duration"),
            F.bool_and(kind.isNull() | (kind == "wrapped")).alias(f"{n}__timestamp"),
            F.bool_or(kind.isNotNull()).alias(f"{n}__any"),
        ]
    kinds = _pick_types(typed.groupBy("store").agg(*checks), names) if names else {}

    def convert(n: str) -> Column:
        k = kinds[n]
        if k == "double":
            return F.col(f"{n}__num")
        if k == "date":
            return F.to_date(F.col(f"{n}__ts"))
        if k == "timestamp":
            return F.col(f"{n}__ts")
        if k == "duration":
            return seconds_to_duration(F.regexp_replace(f"{n}__text", "s$", "").try_cast("double"))
        return F.col(f"{n}__text")

    return typed.select("store", "path", "line_no", *[convert(n).alias(n) for n in names])


def iso_utc(ts: str | Column) -> Column:
    """ISO 8601 text in UTC with microseconds and an explicit +00:00 offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def write_csv_log(rows: DataFrame, out_dir: str, time_col: str = "device_time") -> None:
    """Append readings to the CSV log at ``out_dir``: one file per site and UTC date, with one header.

    A file is the folder ``site=<id>/date=<date>``, since stores cannot lengthen an object:
    each append adds a numbered part, and only the first part of a file starts with the
    header. Records are ordered by ``time_col``, then ``seq``; a reading stored twice is
    written once. A site's day passes through one task, sorted on disk if need be.
    """
    spark = rows.sparkSession
    placed = rows.dropDuplicates(["seq"]).withColumns({"site": F.col("site_id"), "date": F.date_format(time_col, "yyyy-MM-dd")})
    parts = _log_parts(spark, out_dir)
    if parts is None:
        placed = placed.withColumn("part", F.lit(0))
    else:
        touched = placed.select("site", "date").distinct()
        last = parts.select("site", "date", "part").join(touched, ["site", "date"], "left_semi").groupBy("site", "date").agg(
            (F.max("part") + 1).alias("part"))
        placed = placed.join(last, ["site", "date"], "left").withColumn("part", F.coalesce("part", F.lit(0)))
    stage = new_work_dir(spark, "csv-log-stage")
    placed.write.parquet(stage)
    staged = spark.read.schema(placed.schema).parquet(stage)
    for is_new in (True, False):
        chosen = staged.where((F.col("part") == 0) == is_new)
        (chosen.repartition("site", "date").sortWithinPartitions("site", "date", "part", time_col, "seq").write.mode("append")
         .partitionBy("site", "date", "part").options(header=is_new, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", compression="none")
         .csv(out_dir))


def _log_parts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Lines of all parts of a CSV log, or None if nothing was written yet."""
    try:
        return spark.read.schema("value string, site long, date string, part int").text(out_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def csv_log_lines(spark: SparkSession, out_dir: str, table: str = "meter") -> DataFrame:
    """The lines of a CSV log as they lie on disk: ``path`` (``<table>/<site>/<date>.csv``), ``line_no`` from 0 and ``text``."""
    lines = _log_parts(spark, out_dir)
    if lines is None:
        return spark.createDataFrame([], "path string, line_no long, text string")
    place = lines.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_id"))
    order = Window.partitionBy("site", "date").orderBy("part", "_file", "_block", "_id")
    path = F.concat(F.lit(f"{table}/"), F.col("site").cast("string"), F.lit("/"), F.col("date"), F.lit(".csv"))
    return place.select(path.alias("path"), (F.row_number().over(order) - 1).cast("long").alias("line_no"), F.col("value").alias("text"))


def document_export(rows: DataFrame, time_cols: tuple[str, ...] = ("device_time", "system_time")) -> DataFrame:
    """One JSON document per distinct capture; times wrapped as ``{"$date": ISO UTC}``, nulls kept."""
    d = rows.dropDuplicates(["seq"])
    fields = [F.struct(iso_utc(n).alias("$date")).alias(n) if n in time_cols else F.col(n) for n in rows.columns]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return d.select("site_id", "seq", doc.alias("doc"))


def write_documents(docs: DataFrame, out_dir: str) -> None:
    """Write documents as JSON lines, one folder per site."""
    gathered(docs.select("site_id", "doc"), "site_id").write.mode("append").partitionBy("site_id").text(out_dir)

"""Defaults shared by jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import ensure_utc, work_root
from gridlens.sources.tables import read_table

# Reports are evaluated as of the end of the 2024 data year unless told otherwise.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, tzinfo=timezone.utc)


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Prepare the session (UTC clock, shared work folder) and read the named tables."""
    ensure_utc(spark)
    work_root(spark)
    return [read_table(spark, base_dir, n) for n in names]

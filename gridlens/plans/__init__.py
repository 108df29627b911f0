"""Jobs: read a dataset folder, run operators, return the result DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults,
where ``base_dir`` holds one Parquet dataset per table (``<name>.parquet``).
"""

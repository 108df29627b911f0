"""Intermediate tables kept in the shared work folder, so lost executors never lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import new_work_dir


class Staging:
    """Writes intermediate tables below one fresh folder and can drop those it wrote.

    A written table cuts the lineage: later stages read files that every executor
    reaches, and the planner sees real sizes. Tables still read by a returned
    DataFrame stay; superseded ones are dropped as soon as their successor stands.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self._paths: dict[int, str] = {}
        self._made = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        self._made += 1
        path = f"{self.folder}/{self._made:04d}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote; anything else is left alone."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)

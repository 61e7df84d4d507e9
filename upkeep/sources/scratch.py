"""Intermediate tables in the shared checkpoint folder.

Writing an intermediate result cuts its lineage: a lost executor costs only the
tasks it ran, because every later stage rereads the files that all executors see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from .text import hadoop_fs


class Scratch:
    """A fresh folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.count = 0

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once and return the table read back."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{label}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that :meth:`save` of this object wrote."""
        path = saved._scratch_path
        if path.startswith(self.root + "/"):
            fs, jpath = hadoop_fs(self.spark, path)
            fs.delete(jpath, True)

"""Readers for the availability tables stored as Parquet under one folder.

Every reader returns a lazy DataFrame; Catalyst pushes the later filters and
column selections down into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACE_TABLES = ("trace_lines", "host_trace_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trace_lines(spark: SparkSession, tables_dir: str, tables=TRACE_TABLES) -> DataFrame:
    """Raw trace lines of one or more trace tables with a ``source_table`` column.

    Columns: source_table, trace_file, line_no, value.
    """
    parts = [
        read_table(spark, tables_dir, t).select(
            F.lit(t).alias("source_table"), "trace_file", "line_no", "value"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def node_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_events")


def event_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_corrections")


def node_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_catalog")


def platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "platforms")

"""Streaming queries, each a function of (spark, tables_dir) returning the final result.

The tables are read as file streams and processed until everything available
has arrived; checkpoints and result tables go to fresh folders under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import table_path
from ..streaming import jobs as sj


def stream_table(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = sj.BATCH_BYTES) -> DataFrame:
    """A Parquet table read as a file stream with the schema of its current files, ``batch_bytes`` at a time."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # A glob matching the table's path: the file source then accepts a table
    # stored as one file as well as a folder of part files.
    glob = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(glob)


def _trace_stream(spark, tables_dir, tables):
    parts = [stream_table(spark, tables_dir, t).select("value") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _paths(spark, name):
    base = work_path(spark, name)
    return base + "/result", base + "/checkpoint"


def uptime_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, "uptime-stream")
    return sj.uptime_stream(_trace_stream(spark, tables_dir, ["trace_lines"]), target, ckpt)


def availability_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, "availability-stream")
    lines = _trace_stream(spark, tables_dir, ["trace_lines", "host_trace_lines"])
    return sj.availability_stream(lines, target, ckpt)


def windowed_uptime_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, "windowed-uptime")
    return sj.windowed_uptime_stream(stream_table(spark, tables_dir, "node_events"), target, ckpt)


def node_state_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, "node-state")
    return sj.node_state_stream(stream_table(spark, tables_dir, "node_events"), target, ckpt)


def flapping_alert_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, "flapping-alerts")
    return sj.flapping_alert_stream(stream_table(spark, tables_dir, "node_events"), target, ckpt)

"""Text trace sources and sinks.

* :func:`read_text_lines` reads every file under a path (file, folder or glob)
  as lines, the way a Hadoop text input does: compressed files are decoded by
  extension, files named ``_*`` or ``.*`` are skipped, and LF, CR and CRLF all
  end a line.
* :func:`read_numbered_lines` keeps each line's file and 1-based position.  A
  text split carries no line numbers, so the file is read as one value and
  split by position inside its task; a trace file (one monitor's log) must fit
  in executor memory.
* :func:`write_text_lines` is the jobs' sink: part files of ``line`` text, no
  header, hash-partitioned by a key into at most ``n`` files, each sorted by
  the key, refusing an existing folder.
* :func:`export_trace_files` writes a trace table back to one text file per
  trace file, lines in order, for systems that consume the raw files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
WHOLE_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of all files under ``path``, subfolders included; column ``value``.

    Files and folders named ``_*`` or ``.*`` are skipped, those that a pattern matches too.
    """
    return spark.read.schema(TEXT_SCHEMA).option("recursiveFileLookup", True).text(visible_paths(spark, path))


def split_numbered(files: DataFrame, file_col="trace_file", keep=()) -> DataFrame:
    """Explode whole-file rows (``file_col``, value) into (file_col, line_no, value).

    Lines end at LF only, so a carriage return before the LF stays part of the
    line; the empty text after a final LF is not a line.
    """
    value = F.col("value")
    text = F.when(value.endswith("\n"), F.left(value, F.length(value) - 1)).otherwise(value)
    # Only the lines leave the generator: what is computed beside it would run for every line over the whole file.
    lines = F.posexplode(F.when(value != "", F.split(text, "\n", -1))).alias("pos", "line")
    parts = files.select(*keep, file_col, lines)
    return parts.select(*keep, file_col, (F.col("pos") + 1).cast("long").alias("line_no"), F.col("line").alias("value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` with their file path and line number."""
    files = (
        spark.read.schema(WHOLE_FILE_SCHEMA)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("trace_file"), "value")
    )
    return split_numbered(files)


EXPORTED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("trace_file", T.StringType()),
    ]
)


def numbered_exported_lines(files: DataFrame) -> DataFrame:
    """Whole-file rows of an exported trace folder as source_table, trace_file, line_no, value."""
    return split_numbered(files, "trace_file", keep=("source_table",))


def read_exported_trace(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`export_trace_files` back as numbered lines."""
    files = spark.read.schema(EXPORTED_SCHEMA).text(path, wholetext=True)
    return numbered_exported_lines(files)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def visible_paths(spark: SparkSession, path: str) -> list[str]:
    """What a pattern matches without hidden files and folders; a plain path stands for itself."""
    if not any(c in path for c in "*?[{"):
        return [path]
    fs, jpath = hadoop_fs(spark, path)
    found = [s.getPath() for s in fs.globStatus(jpath) or []]
    found = [p.toString() for p in found if not p.getName().startswith(("_", "."))]
    if not found:
        raise FileNotFoundError(f"no input matches {path}")
    return found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_lines(df: DataFrame, path: str, n: int, key: str, line: str) -> None:
    """Write ``line`` text to at most ``n`` files, each key in one file, sorted by key.

    With ``n`` 0 the lines are written as they come, without a shuffle.  Refuses
    an existing ``path``.  The lines go to a new folder beside it, which takes
    the name at the end; a failed run removes that folder and leaves nothing.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    laid_out = df.repartition(int(n), key).sortWithinPartitions(key) if int(n) else df
    fs, final = hadoop_fs(spark, path)
    _, draft = hadoop_fs(spark, f"{path.rstrip('/')}-writing-{uuid.uuid4().hex}")
    try:
        laid_out.select(line).write.mode("errorifexists").text(draft.toString())
        if fs.exists(final) or not fs.rename(draft, final):
            raise FileExistsError(f"output folder already exists: {path}")
    finally:
        fs.delete(draft, True)


def export_trace_files(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write trace lines as text files, one per (source_table, trace_file), in line order.

    Layout: ``path/source_table=<table>/trace_file=<escaped name>/part-*.txt``;
    Spark's partition discovery gives both columns back when the folder is read.
    ``mode="append"`` delivers more files into an existing folder.
    """
    spark = lines.sparkSession
    key = "spark.sql.optimizer.plannedWrite.enabled"
    previous = spark.conf.get(key, None)
    # A planned write would add its own sort on the partition columns, which
    # supersedes the line order; the writer then checks the existing order.
    spark.conf.set(key, "false")
    try:
        (
            lines.repartition("source_table", "trace_file")
            .sortWithinPartitions("source_table", "trace_file", "line_no")
            .select("source_table", "trace_file", "value")
            .write.mode(mode)
            .partitionBy("source_table", "trace_file")
            .text(path)
        )
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)

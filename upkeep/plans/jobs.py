"""The two end-to-end batch jobs over a text trace.

* :func:`total_uptime_job`: total uptime per numeric machine id, written as
  ``machine_id<TAB>total_uptime_s`` lines.
* :func:`availability_job`: the report of machines with enough active days and
  enough uptime per active day, written as text lines, plus the number of
  machines that miss a threshold.

Plan shape (see ``explain``): text scan -> one fused filter/project stage ->
partial aggregation -> one exchange on the machine key -> final aggregation ->
the sink's exchange into ``n`` files.  No row reaches a Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.archive import archive_candidates, archive_events, quarantined_events
from ..operators.profile import (
    MIN_AVG_S,
    MIN_DAYS,
    available_machines,
    machine_profile,
    rejected_machine_count,
    rejected_message,
    report_line,
    total_uptime,
)
from ..operators.trace import lenient_up_lines, quarantine_lines, strict_up_intervals, strict_up_lines, trace_ingest, up_interval_extract
from ..sources.text import read_text_lines, write_text_lines


def _lines(spark: SparkSession, source) -> DataFrame:
    """A trace given as a path (text files) or as a DataFrame with a ``value`` column."""
    if isinstance(source, DataFrame):
        return source.select("value")
    return read_text_lines(spark, source)


def total_uptime_result(spark: SparkSession, source) -> DataFrame:
    """Typed result of the total-uptime job: machine_id, total_uptime_s."""
    return total_uptime(strict_up_intervals(_lines(spark, source)))


def total_uptime_job(spark: SparkSession, source, output: str, n: int) -> None:
    """Run the total-uptime job from ``source`` into the text folder ``output``.

    Fails, leaving no output, when a line cannot be read.  With ``n`` 0 it writes
    the up events unaggregated instead, as ``machine_id<TAB>start:end`` in input order.
    """
    if n == 0:
        up = strict_up_lines(_lines(spark, source))
        write_text_lines(up.select(F.concat_ws("\t", "machine_id", "interval").alias("line")), output, 0, "line", "line")
        return
    result = total_uptime_result(spark, source)
    line = F.concat_ws("\t", "machine_id", "total_uptime_s").alias("line")
    write_text_lines(result.select("machine_id", line), output, n, "machine_id", "line")


def read_total_uptime_output(spark: SparkSession, output: str) -> DataFrame:
    """Parse the job's text output back to machine_id, total_uptime_s."""
    parts = F.split(F.col("value"), "\t", 2)
    return read_text_lines(spark, output).select(
        F.get(parts, 0).cast("long").alias("machine_id"),
        F.get(parts, 1).cast("long").alias("total_uptime_s"),
    )


@dataclass
class AvailabilityRun:
    """Outcome of :func:`availability_job`."""

    output: str
    rejected_machines: int

    @property
    def message(self) -> str:
        return rejected_message(self.rejected_machines)


def availability_profile(spark: SparkSession, source) -> DataFrame:
    """Machine profile of a text trace (``machine`` keyed)."""
    return machine_profile(lenient_up_lines(_lines(spark, source)))


def availability_job(
    spark: SparkSession,
    source,
    output: str,
    n: int,
    min_days: int = MIN_DAYS,
    min_avg_s: float = MIN_AVG_S,
) -> AvailabilityRun:
    """Write the availability report lines and return the rejected-machine count.

    The profile is one row per machine; it is persisted so that the report
    write and the count read the trace once.  With ``n`` 0 the up events are
    written unaggregated instead, as ``machine<TAB>start:end``, and none is rejected.
    """
    if n == 0:
        lines = _lines(spark, source).select("value", *[F.lit(None).alias(c) for c in ("source_table", "trace_file", "line_no")])
        up = up_interval_extract(lines).select(F.concat_ws("\t", "machine", "interval").alias("line"))
        write_text_lines(up, output, 0, "line", "line")
        return AvailabilityRun(output=output, rejected_machines=0)
    profile = availability_profile(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = report_line(available_machines(profile, min_days, min_avg_s))
        write_text_lines(report, output, n, "machine", "report_line")
        rejected = rejected_machine_count(profile, min_days, min_avg_s).first()[0]
    finally:
        profile.unpersist()
    return AvailabilityRun(output=output, rejected_machines=int(rejected))


def read_availability_output(spark: SparkSession, output: str) -> DataFrame:
    """The report folder as machine, report_line (the machine is the text before the TAB)."""
    return read_text_lines(spark, output).select(
        F.substring_index(F.col("value"), "\t", 1).alias("machine"),
        F.col("value").alias("report_line"),
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the stored table; refuses an existing ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trace_ingest_job(lines: DataFrame, events: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Store the typed events of a trace, and the lines that have none or lack a time with their reason.

    ``lines`` has source_table, trace_file, line_no and value.  Returns both stored tables.
    """
    return write_table(trace_ingest(lines), events), write_table(quarantine_lines(lines), quarantine)


def unified_archive_job(numeric: DataFrame, hosts: DataFrame, typed: DataFrame, catalog: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Store the unified events of all sources, and every row that is not among them with its source and reason.

    ``numeric`` and ``hosts`` are ingested text events, ``typed`` corrected events.
    Their rows are parsed and matched once; ``output/rows`` keeps them with what
    became of each, so an archived event can be traced back.  The source rows of
    ``output/events`` and the rows of ``output/quarantine`` add up to the input.
    Returns both stored tables.
    """
    rows = write_table(archive_candidates(numeric, hosts, typed, catalog), f"{output}/rows")
    return write_table(archive_events(rows, catalog), f"{output}/events"), write_table(quarantined_events(rows), f"{output}/quarantine")

"""From raw trace lines to typed up intervals.

Two parsers exist because the two availability jobs read the same text
differently:

* :func:`strict_up_intervals` (total-uptime job) keys machines by their integer
  value and fails the run on any line it cannot read.
* :func:`lenient_up_lines` (availability report) keys machines by their text and
  voids unreadable intervals while keeping the machine.

Both classify each line with one ordered ``when`` chain used as the filter, so
a failure is raised exactly for the lines the job would read, whatever the
optimizer does with later filters.  Each line is split once: the split array is
produced by a ``Generate`` node, which later projections and filters read
without re-evaluating the regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import decimal_time, machine_id, valid_time
from ..functions.tokens import (
    field,
    fields_single_separator,
    fields_trimmed,
    fields_whitespace_runs,
    n_fields,
    starts_with_ws,
    strip_ws,
)

SKIP = "skip"
UP = "up"


def with_fields(lines: DataFrame, fields: Column, name: str = "t") -> DataFrame:
    """Add the split array as column ``name``, computed once per line."""
    return lines.select("*", F.explode(F.array(fields)).alias(name))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value))


def strict_line_kind(t: Column, value: Column) -> Column:
    """'up' or 'skip' for the total-uptime job; raises on lines it cannot read."""
    f0 = field(t, 0)
    return (
        F.when(n_fields(t) < 5, F.lit(SKIP))
        .when(f0 == "", _fail("trace line starts with whitespace: ", value))
        .when(f0.startswith("#"), F.lit(SKIP))
        .when(machine_id(field(t, 1)).isNull(), _fail("machine is not an integer: ", value))
        .when(field(t, 2) == "1", F.lit(UP))
        .otherwise(F.lit(SKIP))
    )


def strict_up_intervals(lines: DataFrame, value_col: str = "value", keep=()) -> DataFrame:
    """Up intervals as the total-uptime job reads them.

    Splits at every single whitespace character; skips short and comment lines;
    fails on an empty first field, a non-integer machine or an unreadable time
    of an up event.  Columns: ``*keep``, machine_id, start_s, end_s.
    """
    value = F.col(value_col)
    df = with_fields(lines.select(*keep, value_col), fields_single_separator(value))
    df = df.where(strict_line_kind(F.col("t"), value) == UP)
    start = valid_time(field("t", 3))
    end = valid_time(field("t", 4))
    return df.select(
        *keep,
        machine_id(field("t", 1)).alias("machine_id"),
        F.coalesce(start, _fail("unreadable start time: ", value)).alias("start_s"),
        F.coalesce(end, _fail("unreadable end time: ", value)).alias("end_s"),
    )


def strict_up_lines(lines: DataFrame) -> DataFrame:
    """Up events as the total-uptime job reads them, unaggregated: machine_id and the raw ``start:end`` text."""
    value = F.col("value")
    df = with_fields(lines.select("value"), fields_single_separator(value))
    df = df.where(strict_line_kind(F.col("t"), value) == UP)
    return df.select(machine_id(field("t", 1)).alias("machine_id"), F.concat_ws(":", field("t", 3), field("t", 4)).alias("interval"))


def lenient_line_kind(t: Column, value: Column) -> Column:
    """'up' or 'skip' for the availability report; raises on an empty first field."""
    f0 = field(t, 0)
    return (
        F.when(n_fields(t) < 5, F.lit(SKIP))
        .when(f0 == "", _fail("trace line starts with whitespace: ", value))
        .when(f0.startswith("#"), F.lit(SKIP))
        .when(field(t, 2) == "1", F.lit(UP))
        .otherwise(F.lit(SKIP))
    )


def lenient_up_lines(lines: DataFrame, value_col: str = "value", keep=()) -> DataFrame:
    """Up lines as the availability report reads them, one row per line.

    Splits at whitespace runs; machine is the second field verbatim.  An
    interval is valid when both times are decimal numbers within 64-bit range;
    otherwise start_s and end_s are both null and the row still names its
    machine.  Columns: ``*keep``, machine, start_s, end_s.
    """
    value = F.col(value_col)
    df = with_fields(lines.select(*keep, value_col), fields_whitespace_runs(value))
    df = df.where(lenient_line_kind(F.col("t"), value) == UP)
    df = df.select(
        *keep,
        field("t", 1).alias("machine"),
        valid_time(field("t", 3)).alias("_s"),
        valid_time(field("t", 4)).alias("_e"),
    )
    ok = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    return df.select(
        *keep,
        "machine",
        F.when(ok, F.col("_s")).alias("start_s"),
        F.when(ok, F.col("_e")).alias("end_s"),
    )


def up_interval_extract(lines: DataFrame) -> DataFrame:
    """Up events unaggregated: machine and the raw ``start:end`` text.

    Input: source_table, trace_file, line_no, value.  A narrow transformation:
    no shuffle, input order within a file is kept.
    """
    value = F.col("value")
    df = with_fields(lines, fields_whitespace_runs(value))
    df = df.where(lenient_line_kind(F.col("t"), value) == UP)
    return df.select(
        "source_table",
        "trace_file",
        "line_no",
        field("t", 1).alias("machine"),
        F.concat_ws(":", field("t", 3), field("t", 4)).alias("interval"),
    )


def interval_durations(lines: DataFrame) -> DataFrame:
    """Each valid up interval with both duration rules and its start day."""
    up = lenient_up_lines(lines, keep=("source_table", "trace_file", "line_no"))
    up = up.where(F.col("start_s").isNotNull())
    return up.select(
        "source_table",
        "trace_file",
        "line_no",
        "machine",
        "start_s",
        "end_s",
        (F.col("end_s").cast("long") - F.col("start_s").cast("long")).alias(
            "duration_endpoints_s"
        ),
        (F.col("end_s") - F.col("start_s")).cast("long").alias("duration_difference_s"),
        (F.col("start_s") / 86400).cast("long").alias("start_day"),
    )


def trace_ingest(lines: DataFrame) -> DataFrame:
    """Typed event rows with provenance, one per data line, unreadable times null.

    A data line has at least five fields after trimming and its first field
    does not start with '#'.  Input: source_table, trace_file, line_no, value.
    """
    df = with_fields(lines, fields_trimmed(F.col("value")))
    t = F.col("t")
    df = df.where((n_fields(t) >= 5) & ~field(t, 0).startswith("#"))
    return df.select(
        "source_table",
        "trace_file",
        "line_no",
        field(t, 0).alias("event_id"),
        field(t, 1).alias("machine"),
        field(t, 2).alias("event_type"),
        decimal_time(field(t, 3)).alias("start_s"),
        decimal_time(field(t, 4)).alias("end_s"),
        (F.size(t) - 5).cast("int").alias("extra_fields"),
    )


def line_reason(value: Column, t: Column) -> Column:
    """First reason a non-blank, non-comment line is malformed, else null.

    ``t`` is the trimmed split of ``value``.
    """
    return (
        F.when(starts_with_ws(value), F.lit("leading_whitespace"))
        .when(n_fields(t) < 5, F.lit("short"))
        .when(~field(t, 2).isin("0", "1"), F.lit("bad_type"))
        .when(decimal_time(field(t, 3)).isNull(), F.lit("bad_start"))
        .when(decimal_time(field(t, 4)).isNull(), F.lit("bad_end"))
    )


def is_blank_or_comment(value: Column) -> Column:
    trimmed = strip_ws(value)
    return (trimmed == "") | trimmed.startswith("#")


def malformed_trace_lines(lines: DataFrame) -> DataFrame:
    """Quarantine list: lines that are neither blank, comments nor well-formed events."""
    df = with_fields(lines, fields_trimmed(F.col("value")))
    df = df.where(~is_blank_or_comment(F.col("value")))
    df = df.select(
        "source_table",
        "trace_file",
        "line_no",
        line_reason(F.col("value"), F.col("t")).alias("reason"),
        "value",
    )
    return df.where(F.col("reason").isNotNull())


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that :func:`trace_ingest` cannot type fully, with their malformed reason.

    These are the non-blank, non-comment lines that yield no event row (fewer
    than five fields) or a row with an unreadable start or end.
    """
    df = with_fields(lines, fields_trimmed(F.col("value")))
    t = F.col("t")
    incomplete = (
        (n_fields(t) < 5)
        | decimal_time(field(t, 3)).isNull()
        | decimal_time(field(t, 4)).isNull()
    )
    df = df.where(~is_blank_or_comment(F.col("value")) & incomplete)
    return df.select(
        "source_table",
        "trace_file",
        "line_no",
        line_reason(F.col("value"), t).alias("reason"),
        "value",
    )


def line_kind(value: Column, t: Column) -> Column:
    """blank, comment, short, up, down or other, the first that applies."""
    trimmed = strip_ws(value)
    return (
        F.when(trimmed == "", F.lit("blank"))
        .when(trimmed.startswith("#"), F.lit("comment"))
        .when(n_fields(t) < 5, F.lit("short"))
        .when(field(t, 2) == "1", F.lit("up"))
        .when(field(t, 2) == "0", F.lit("down"))
        .otherwise(F.lit("other"))
    )


def trace_line_quality(lines: DataFrame) -> DataFrame:
    """Per trace file, counts of lines by kind and of events with unreadable times."""
    df = with_fields(lines, fields_trimmed(F.col("value")))
    df = df.select(
        "source_table",
        "trace_file",
        line_kind(F.col("value"), F.col("t")).alias("kind"),
        (
            decimal_time(field("t", 3)).isNull() | decimal_time(field("t", 4)).isNull()
        ).alias("bad_time"),
    )
    k = F.col("kind")
    return df.groupBy("source_table", "trace_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "blank").alias("blank_lines"),
        F.count_if(k == "comment").alias("comment_lines"),
        F.count_if(k == "short").alias("short_lines"),
        F.count_if(k == "up").alias("up_lines"),
        F.count_if(k == "down").alias("down_lines"),
        F.count_if(k == "other").alias("other_type_lines"),
        F.count_if(k.isin("up", "down") & F.col("bad_time")).alias("unreadable_time_lines"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least five trimmed fields whose first field is not a comment.

    Adds the split array ``t``.
    """
    df = with_fields(lines, fields_trimmed(F.col("value")))
    return df.where((n_fields(F.col("t")) >= 5) & ~field("t", 0).startswith("#"))


def duplicate_trace_lines(lines: DataFrame) -> DataFrame:
    """Event lines delivered more than once within a table, with copies and first position.

    One aggregation keyed by (source_table, value): partial aggregation keeps
    the shuffle at one row per distinct line per task even for hot lines.
    """
    df = data_lines(lines)
    first = F.min(F.struct("trace_file", "line_no"))
    agg = df.groupBy("source_table", "value").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("first")
    )
    return agg.where(F.col("copies") >= 2).select(
        "source_table",
        "value",
        "copies",
        F.col("first.trace_file").alias("first_trace_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def machine_norm_key(machine: Column) -> Column:
    """Lower-cased, trailing dots removed, leading zeros removed from all-digit keys."""
    k = F.regexp_replace(F.lower(machine), r"\.+$", "")
    stripped = F.regexp_replace(k, r"^0+(?=[0-9])", "")
    return F.when(k.rlike(r"^[0-9]+$"), stripped).otherwise(k)


def machine_key_variants(lines: DataFrame) -> DataFrame:
    """Machine keys that differ only in case, trailing dots or leading zeros."""
    df = with_fields(lines, fields_whitespace_runs(F.col("value")))
    t = F.col("t")
    df = df.where((n_fields(t) >= 5) & ~field(t, 0).startswith("#"))
    per_key = df.groupBy(field(t, 1).alias("machine")).agg(F.count(F.lit(1)).alias("lines"))
    per_key = per_key.withColumn("norm_key", machine_norm_key(F.col("machine")))
    shared = (
        per_key.groupBy("norm_key")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
        .select("norm_key")
    )
    return per_key.join(shared, "norm_key").select("machine", "norm_key", "lines")


def uptime_input_violations(lines: DataFrame) -> DataFrame:
    """Lines that would make the total-uptime job fail, with the first reason."""
    value = F.col("value")
    df = with_fields(lines, fields_single_separator(value))
    t = F.col("t")
    f0 = field(t, 0)
    reason = (
        F.when(n_fields(t) < 5, F.lit(None))
        .when(f0 == "", F.lit("empty_first_field"))
        .when(f0.startswith("#"), F.lit(None))
        .when(machine_id(field(t, 1)).isNull(), F.lit("bad_machine"))
        .when(
            (field(t, 2) == "1")
            & (valid_time(field(t, 3)).isNull() | valid_time(field(t, 4)).isNull()),
            F.lit("bad_time"),
        )
    )
    df = df.select("source_table", "trace_file", "line_no", reason.cast("string").alias("reason"))
    return df.where(F.col("reason").isNotNull())

"""Column expressions that split raw trace lines into fields.

A trace line holds whitespace-separated fields
``event_id machine event_type start end [extra ...]``.  Two tokenizing rules
exist and they give different fields on dirty lines:

* *single separator*: every ASCII whitespace character ends a field, so two
  separators in a row make an empty field and shift the fields after it;
  trailing empty fields are dropped.  The total-uptime job uses it.
* *whitespace runs*: a run of whitespace is one separator; trailing whitespace
  adds no field, leading whitespace makes the first field empty.  The
  availability report uses it.

All patterns are Java regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace characters: space, tab, LF, VT, FF, CR.
WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"

TRAILING_WS = WS_CLASS + r"+\z"
LEADING_WS = "^" + WS_CLASS + "+"
EDGE_WS = "^" + WS_CLASS + "+|" + WS_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_ws(value: Column | str) -> Column:
    return F.regexp_replace(_col(value), TRAILING_WS, "")


def strip_ws(value: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(value), EDGE_WS, "")


def starts_with_ws(value: Column | str) -> Column:
    return _col(value).rlike("^" + WS_CLASS)


def fields_single_separator(value: Column | str) -> Column:
    """Split at every single whitespace character, trailing empty fields dropped.

    All whitespace becomes spaces first: splitting at one plain character needs no
    regular expression, which would be compiled again for every line.
    """
    spaced = _col(value)
    for ws in "\t\n\x0B\f\r":
        spaced = F.replace(spaced, F.lit(ws), F.lit(" "))
    return F.split(F.rtrim(spaced), " ", -1)


def fields_whitespace_runs(value: Column | str) -> Column:
    """Split at whitespace runs; trailing whitespace adds no field."""
    return F.split(strip_trailing_ws(value), WS_CLASS + "+", -1)


def fields_trimmed(value: Column | str) -> Column:
    """Split at whitespace runs after removing leading and trailing whitespace."""
    return F.split(strip_ws(value), WS_CLASS + "+", -1)


def field(fields: Column | str, i: int) -> Column:
    """0-based field ``i``; null past the end (never raises under ANSI mode)."""
    return F.get(_col(fields), i)


def n_fields(fields: Column | str) -> Column:
    """Number of fields.  An empty text splits into one empty field; it counts as 0."""
    f = _col(fields)
    return F.when((F.size(f) == 1) & (F.get(f, 0) == ""), F.lit(0)).otherwise(F.size(f))

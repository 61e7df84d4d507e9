"""Typed parsing of trace tokens, done with built-in casts (no Python per row).

* A *decimal time* is a finite decimal number, optionally signed and optionally
  in exponent notation (``1609722000``, ``1611173107.721``,
  ``1.6198787940E+09``, ``.5``).  ``n/a``, ``NaN``, ``Infinity``, ``12:30:05``,
  ``-`` and hexadecimal forms are not.
* A *valid time* is a decimal time whose value also fits a 64-bit integer after
  truncation toward zero.
* A *machine id* is an optionally signed integer of ASCII digits that fits in
  64 bits (``007`` is 7).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_time(token: Column | str) -> Column:
    """The token as a double when it is a finite decimal number, else null."""
    t = _col(token)
    d = t.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, d)


def valid_time(token: Column | str) -> Column:
    """The token as a double when it is a decimal time within 64-bit range, else null."""
    t = _col(token)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & d.try_cast("long").isNotNull(), d)


def machine_id(token: Column | str) -> Column:
    """The token as a long when it is an optionally signed ASCII integer in 64 bits."""
    t = _col(token)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value (floor, independent of the session zone)."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def day_start_s(day: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("double") * SECONDS_PER_DAY


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as fractional seconds since 1970 (independent of the session zone)."""
    return F.unix_micros(_col(ts)).cast("double") / 1e6


def seconds_to_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_micros((_col(seconds) * 1e6).cast("long"))


def month_of(seconds: Column | str) -> Column:
    """First day of the UTC month containing an epoch-seconds value."""
    return F.trunc(utc_day(seconds), "month")

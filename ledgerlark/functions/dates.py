"""Date expressions: lenient sheet-date parsing, UTC strings, Sunday weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_UTC_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def parse_sheet_date(cell: Column) -> Column:
    """Parse a sheet date cell to TIMESTAMP_NTZ; null when no accepted layout fits.

    Parsing never goes through a zoned timestamp, so the session time zone
    cannot shift the result.
    """
    return F.coalesce(
        F.try_to_date(cell, "yyyy-MM-dd").cast("timestamp_ntz"),
        F.when(cell.rlike(_DATETIME_RE), cell.try_cast("timestamp_ntz")),
        F.try_to_date(cell, "dd/MM/yyyy").cast("timestamp_ntz"),
    )


def parse_utc(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` (UTC) to a zone-less timestamp holding the UTC wall time."""
    return F.when(text.rlike(_UTC_RE), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def sunday_week_start(d: Column) -> Column:
    """The Sunday on or before ``d`` (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_number(d: Column) -> Column:
    """Week of year with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)

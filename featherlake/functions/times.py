"""Times, days and durations.

Stamps are ``timestamp_ntz`` holding UTC. Every helper here is independent of the session
time zone: formatting goes through the zone-free string cast of ``timestamp_ntz`` rather than
``date_format``, which would convert through the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def day_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day: str | Column) -> Column:
    """The day at 00:00:00 as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed fractional seconds from ``earlier`` to ``later``, microsecond precise."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("double") / 1e6


def days_before(ts: str | Column, days: str | Column) -> Column:
    """``ts`` minus a whole number of days (NULL days gives NULL)."""
    days = F.lit(days) if isinstance(days, int) else _col(days)
    return _col(ts) - F.make_dt_interval(days.cast("int"))


def iso_text(ts: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff', always six fraction digits."""
    ts = _col(ts)
    whole = F.regexp_replace(F.substring(ts.cast("string"), 1, 19), " ", "T")
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint") % 1_000_000
    return F.when(ts.isNotNull(), F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def parse_iso(text: str | Column) -> Column:
    """ISO-8601 'YYYY-MM-DDTHH:MM:SS' with an optional fraction of up to six digits;
    anything else (or an impossible date) gives NULL."""
    text = _col(text)
    return F.when(text.rlike(ISO_TEXT), text.try_cast("timestamp_ntz"))


def partition_folder(day: str | Column) -> Column:
    """'date=YYYY-MM-DD' folder name of a partition day."""
    return F.concat(F.lit("date="), _col(day).cast("string"))


def parse_partition_folder(folder: str | Column) -> Column:
    """The day named by a 'date=YYYY-MM-DD' folder."""
    folder = _col(folder)
    return F.when(folder.startswith("date="),
                  F.substring_index(folder, "=", -1).try_cast("date"))

"""Calendar expressions over timestamps without a zone.

All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation, and none depends on the session time zone:
inputs are ``TIMESTAMP_NTZ`` or epoch seconds, and zone conversions name
their zones explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"  # four-digit year, two-digit month
DAY_FORMAT = "yyyy-MM-dd"  # zero-padded calendar day
RECORD_DATE_FORMAT = "yyyy/MM/dd"  # slash-separated day used in forecast text records

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def month_label(ts: str | Column) -> Column:
    """'YYYY-MM' text of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(ts), MONTH_FORMAT)


def day_label(ts: str | Column) -> Column:
    """'YYYY-MM-DD' text of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(ts), DAY_FORMAT)


def date_labels(df, ts: str = "ts"):
    """Add ``day`` (DATE), ``month`` ('YYYY-MM') and ``day_label`` ('YYYY-MM-DD')."""
    return df.select(
        "*",
        calendar_day(ts).alias("day"),
        month_label(ts).alias("month"),
        day_label(ts).alias("day_label"),
    )


def as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def on_days(ts: str | Column, first: str | _dt.date, last: str | _dt.date | None = None) -> Column:
    """Rows whose timestamp falls on a calendar day from ``first`` to ``last``, inclusive.

    Written as a half-open range on the raw column so the comparison reaches
    Parquet and JDBC sources as a pushed filter. NULL timestamps never match.
    """
    first_d = as_date(first)
    last_d = as_date(last) if last is not None else first_d
    start = _dt.datetime.combine(first_d, _dt.time())
    end = _dt.datetime.combine(last_d + _dt.timedelta(days=1), _dt.time())
    c = _col(ts)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def valid_start(ts: str | Column) -> Column:
    """True for times other than NULL and 1970-01-01 00:00:00, which broken clocks record."""
    return F.coalesce(_col(ts) != F.expr(_EPOCH_NTZ), F.lit(False))


def epoch_seconds_to_ntz(seconds: str | Column) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` of epoch seconds (fractions kept to the microsecond)."""
    micros = F.floor(_col(seconds) * F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def epoch_seconds_to_utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, computed without any time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def epoch_seconds_to_local_date(seconds: str | Column, tz: str | Column) -> Column:
    """Calendar date of epoch seconds in zone ``tz`` (a name or a column of names)."""
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.to_date(F.convert_timezone(F.lit("UTC"), tz_col, epoch_seconds_to_ntz(seconds)))

"""Date and timestamp helpers, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.identifiers import ColumnOrName, as_column

UNDATED = "00000000"
DAY_FORMAT = "%Y%m%d"
MICROS_PER_DAY = 86_400_000_000


def parse_day(text: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date (year 1 or later); return null for any other input."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def time_slot(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros``, in microseconds since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (time_slot(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def format_run_date(run_date: str | None) -> str:
    """Validate and return a yyyyMMdd run date, defaulting to today."""
    if run_date is None:
        return date.today().strftime(DAY_FORMAT)
    if datetime.strptime(run_date, DAY_FORMAT).strftime(DAY_FORMAT) != run_date:
        raise ValueError(f"run date must be written as yyyyMMdd, not {run_date!r}")
    return run_date

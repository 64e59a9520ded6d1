"""Date and local timestamp helpers. All results are independent of the session time zone."""

import calendar
import re
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    substring,
    to_date,
    trim,
    when,
)

GRID_DATE_FORMAT = "yyyy/MM/dd"


def parse_date(column: Column | str, date_format: str = GRID_DATE_FORMAT) -> Column:
    """Trim and strictly parse a date, returning null if invalid. The format must use yyyy, MM and dd."""
    pattern = "".join(
        "[0-9]" if char.isalpha() else re.escape(char) for char in date_format
    )
    trimmed = trim(column)
    year, month, day = (
        substring(trimmed, date_format.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    # Spark accepts year 0000, which is not a valid calendar year.
    is_well_formed = trimmed.rlike(rf"\A{pattern}\z") & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def second_of_day(time_col: str) -> Column:
    """Convert a strict HH:mm:ss string to seconds since midnight, returning null if invalid."""
    hours, minutes, seconds = (
        substring(time_col, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    is_valid = col(time_col).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return when(is_valid, hours * 3600 + minutes * 60 + seconds)


def day_literal(day: date) -> Column:
    """Return a date literal, cast from a string because `lit` fails on years before 1000."""
    return lit(day.isoformat()).cast("date")


def local_time_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def combine_date_and_time(day: str, time_of_day: time) -> Column:
    """Combine the date column `day` with `time_of_day` into a local timestamp."""
    return col(day).cast("timestamp_ntz") + lit(time_of_day.isoformat()).cast(
        "interval hour to second"
    )


def format_local_time(timestamp_col: str) -> Column:
    """Format a local timestamp as MM/dd/yyyy HH:mm:ss.

    Using `date_format` alone would shift times that fall in a daylight saving gap of the session time zone.
    """
    time_part = substring(col(timestamp_col).cast("string"), 12, 8)
    return concat(F.date_format(to_date(timestamp_col), "MM/dd/yyyy "), time_part)


def subtract_months(day: date, months: int) -> date:
    """Subtract `months` from `day`, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))

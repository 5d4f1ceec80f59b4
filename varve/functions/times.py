"""Helpers for timestamps without a time zone.

All timestamps in the lake are UTC, stored as ``timestamp_ntz``. Spark's ``date_format`` and ``date_trunc`` convert
through the session time zone, which shifts values in a daylight-saving gap, so these helpers avoid them.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_part,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    rpad,
    second,
    split_part,
    substring_index,
    trunc,
    unix_date,
    when,
)

# End date of a record version that has not been superseded.
OPEN_END_DATE = datetime(9999, 12, 31)

DATE_PARTS = ("year", "month", "day")

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def instant(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(None if value is None else value.isoformat(" ")).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return instant(datetime(1970, 1, 1)) + make_dt_interval(
        secs=timestamp.cast("decimal(18,6)")
    )


def parse_stamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string; return null for other formats and invalid timestamps."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def normalize_iso_timestamp(text: Column) -> Column:
    """Rewrite ``yyyy-MM-ddTHH:mm:ssZ`` as ``yyyy-MM-dd HH:mm:ss`` and leave any other text unchanged."""
    return regexp_replace(text, rf"\A({_DATE_PATTERN})T({_TIME_PATTERN})Z\z", "$1 $2")


def format_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds."""
    return substring_index(time.cast("string"), ".", 1)


def format_millis(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncated to milliseconds."""
    with_decimal_point = substring_index(concat(time.cast("string"), lit(".")), ".", 2)
    return rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSS"), "0")


def date_parts(time: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values."""
    date = time.cast("date").cast("string")
    return {
        part: split_part(date, lit("-"), lit(position))
        for position, part in enumerate(DATE_PARTS, 1)
    }


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch, dropping fractional seconds."""
    days = unix_date(time.cast("date")).cast("bigint")
    return ((days * 24 + hour(time)) * 60 + minute(time)) * 60 + second(time)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return epoch_seconds(time) * 10**6 + (
        date_part(lit("second"), time) % 1 * 10**6
    ).cast("bigint")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(time)
    )


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(time.cast("date"), "week")

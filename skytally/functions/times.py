"""Parse timestamps and extract their UTC components, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch milliseconds of the earliest and latest timestamps in the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d{3})?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_MONTH_FIRST = r"\A(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)\z"
_ZONE_LETTERS = re.compile("[VzOXxZ]")


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is unparseable.

    Two formats are supported, without trimming: ``yyyy-MM-dd`` with an optional ``T`` or space and
    ``HH:mm:ss[.SSS][Z|+HH:mm|-HH:mm]``, and ``M/d/yy H:mm`` in the years 2000 to 2099. Strings
    without an offset are treated as UTC. Invalid dates and times return null.
    """
    with_offset = (
        F.when(text.rlike(rf"\A{_DATE}{_TIME_OF_DAY}{_OFFSET}\z"), text)
        .when(text.rlike(rf"\A{_DATE}{_TIME_OF_DAY}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_MONTH_FIRST),
            F.regexp_replace(text, _MONTH_FIRST, "20$3-$1-$2T$4:00Z"),
        )
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_millis(
        F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def to_timestamp(
    value: Column, data_type: DataType, time_format: str | None = None
) -> Column:
    """Convert a column to a timestamp according to its data type.

    Strings are parsed with ``time_format``, a Spark datetime pattern, if given, and otherwise with
    :func:`parse_time`. Dates, timestamps and strings without a zone or offset are treated as UTC.
    """
    match data_type:
        case TimestampType():
            return value
        case TimestampNTZType() | DateType():
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            elapsed = value.cast("timestamp_ntz") - epoch
            return F.timestamp_seconds(elapsed.cast("decimal(18, 6)"))
        case StringType() if time_format and _ZONE_LETTERS.search(
            re.sub("'[^']*'", "", time_format)
        ):
            # The zone may be optional, and only the JSON reader accepts a default time zone.
            options = {"timestampFormat": time_format, "timeZone": "UTC"}
            return F.from_json(F.to_json(F.array(value)), "ARRAY<TIMESTAMP>", options)[
                0
            ]
        case StringType() if time_format:
            return F.try_to_timestamp(
                F.concat(value, F.lit(" Z")), F.lit(f"{time_format} X")
            )
        case StringType():
            return parse_time(value)
        case IntegralType():
            return from_epoch_millis(value)
    raise ValueError(f"a {data_type.simpleString()} column cannot be read as a time")


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day (0 to 23), including for timestamps before 1970."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))

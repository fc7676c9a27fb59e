"""Time conversions that never fail a job and never depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark timestamps cover years 0001 to 9999; epochs outside that range give null
# instead of an overflow error (ANSI mode is on by default).
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_millis_to_time(millis: Column) -> Column:
    """Epoch milliseconds (consumer dialect) to a timestamp, keeping the fraction."""
    return F.when(millis.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds (traffic-logger dialect) to a timestamp."""
    return F.when(
        seconds.between(_MIN_MILLIS // 1000, _MAX_MILLIS // 1000), F.timestamp_seconds(seconds)
    )


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_from_wall_clock(ntz: Column) -> Column:
    """The instant whose UTC wall clock is the given TIMESTAMP_NTZ value."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz))


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT"}


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant in UTC.

    In a UTC session this is plain ``date_format``. Otherwise the text is
    assembled from the fields of the UTC wall clock, so a session zone with
    daylight-saving gaps cannot shift it.
    """
    session = SparkSession.getActiveSession()
    if session is not None and session.conf.get("spark.sql.session.timeZone", None) in _UTC_NAMES:
        return F.date_format(ts, TEXT_TIME_FORMAT)
    wall = utc_wall_clock(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.second(wall),
    )


def parse_utc_text(text: Column, fmt: str = TEXT_TIME_FORMAT) -> Column:
    """Parse wall-clock text as a UTC instant; text not in the format gives null.

    An explicit ``+0000`` offset is appended and parsed, so the session zone
    plays no part; text that already carries an offset does not match.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))

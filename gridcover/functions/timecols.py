"""Time expressions on UTC wall-clock ``TIMESTAMP_NTZ`` values.

They read and build the wall-clock fields directly, so results never depend on the session time
zone (``date_trunc`` on an NTZ value goes through the session zone and can shift in DST gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that holds a date, alone or with a time of day, and no time zone.
_NO_ZONE = r"^\s*\d{4}-\d{1,2}-\d{1,2}([T ][\d:.]*)?\s*$"
_DATED = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]"


def utc_time(c: Column | str, kind: T.DataType) -> Column:
    """A time of any type as UTC wall-clock time; NULL when it can't be read.

    A zoned timestamp is the wall-clock time of its instant; a date is its midnight. Text may carry an
    offset or a zone, and counts as UTC without one.
    """
    c = F.col(c) if isinstance(c, str) else c

    def of_instant(t: Column) -> Column:
        return F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    if isinstance(kind, T.TimestampNTZType):
        return c
    if isinstance(kind, T.TimestampType):
        return of_instant(c)
    if isinstance(kind, T.DateType):
        return c.cast("timestamp_ntz")
    if isinstance(kind, T.StringType):
        # Each text is read in the way that doesn't depend on the session's time zone.
        return (F.when(c.rlike(_NO_ZONE), c.try_cast("timestamp_ntz"))
                .when(c.rlike(_DATED), of_instant(c.try_cast("timestamp"))))
    raise TypeError(f"times can't be of type {kind.simpleString()}")


def one_hour() -> Column:
    """A one-hour day-time interval."""
    return F.expr("INTERVAL 1 HOUR")


def floor_hour(c: Column | str) -> Column:
    """Start of the clock hour holding ``c`` (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def floor_minute(c: Column | str) -> Column:
    """Start of the clock minute holding ``c`` (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def display_text(c: Column | str) -> Column:
    """``2024-03-05 07:00`` as ``2024-03-05T07:00:00.000Z``.

    Built from the wall-clock fields: ``date_format`` goes through the session time zone and
    moves times that fall in a daylight-saving gap there.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.000Z", F.year(c), F.month(c),
                           F.dayofmonth(c), F.hour(c), F.minute(c), F.floor(F.second(c)))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``, exact to the microsecond."""
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    later = F.col(later) if isinstance(later, str) else later
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)

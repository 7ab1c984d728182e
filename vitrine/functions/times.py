"""Event-time expressions on epoch milliseconds.

Hours and text labels are computed arithmetically from the epoch value, so they
are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant (``TIMESTAMP``, millisecond precision).

    Null for values outside the years 1 to 9999, which no calendar time has.
    """
    return F.when(_col(ms).between(FIRST_MS, LAST_MS), F.timestamp_millis(_col(ms)))


def event_hour(ms: Column | str) -> Column:
    """Hour of day in UTC, 0 to 23."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def _utc_parts(ms: Column) -> tuple[Column, Column, Column, Column, Column]:
    day = F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hour = F.floor(of_day / MS_PER_HOUR).cast("int")
    minute = F.floor(F.pmod(of_day, F.lit(MS_PER_HOUR)) / MS_PER_MINUTE).cast("int")
    second = F.floor(F.pmod(of_day, F.lit(MS_PER_MINUTE)) / MS_PER_SECOND).cast("int")
    milli = F.pmod(of_day, F.lit(MS_PER_SECOND)).cast("int")
    return day, hour, minute, second, milli


def utc_compact_label(ms: Column | str) -> Column:
    """``yyyyMMddHHmmss`` in UTC; the text order equals the time order."""
    day, hour, minute, second, _ = _utc_parts(_col(ms))
    return F.concat(F.translate(day.cast("string"), "-", ""),
                    F.format_string("%02d%02d%02d", hour, minute, second))


def utc_millis_text(ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    day, hour, minute, second, milli = _utc_parts(_col(ms))
    return F.concat(day.cast("string"),
                    F.format_string(" %02d:%02d:%02d.%03d", hour, minute, second, milli))


def window_end_after(ms: Column | str, slide_ms: int) -> Column:
    """Least multiple of ``slide_ms`` strictly greater than ``ms``, in milliseconds."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(slide_ms)) + F.lit(slide_ms)

"""Time conversions.

Nanoseconds since 1970 UTC (BIGINT) are the key everywhere; seconds, Spark
timestamps and text are derived.  Long division uses Spark's integral ``div``,
never ``/``, so no instant passes through a double.  ``floor_div`` rounds toward the
past, which matters for instants before 1970.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
NS_PER_MIN = 60 * NS_PER_S
NS_PER_HOUR = 3600 * NS_PER_S
NS_PER_DAY = 86400 * NS_PER_S

UNITS_NS = {
    "SECOND": NS_PER_S,
    "MINUTE": NS_PER_MIN,
    "HOUR": NS_PER_HOUR,
    "DAY": NS_PER_DAY,
    "WEEK": 7 * NS_PER_DAY,
}


def to_ns(value, zone: str = "UTC") -> int:
    """A driver-side parameter (text, datetime, epoch seconds or ns) as epoch ns.

    Text is 'YYYY-MM-DD[ HH:MM[:SS[.fffffffff]]]' wall clock in ``zone``.
    Integers above 1e14 are taken as nanoseconds, others as seconds.
    """
    if value is None:
        return None
    if isinstance(value, int):
        return value if abs(value) > 10**14 else value * NS_PER_S
    if isinstance(value, float):
        return int(round(value * NS_PER_S))
    if isinstance(value, _dt.datetime):
        moment = value if value.tzinfo else value.replace(tzinfo=ZoneInfo(zone))
        delta = moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * NS_PER_S + delta.microseconds * NS_PER_US
    text = str(value).strip()
    frac_ns = 0
    if "." in text:
        text, frac = text.split(".", 1)
        frac_ns = int(frac.ljust(9, "0")[:9])
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            parsed = _dt.datetime.strptime(text, fmt)
            break
        except ValueError:
            continue
    else:
        raise ValueError(f"unrecognised time: {value!r}")
    return to_ns(parsed, zone) + frac_ns


def floor_div(col: Column, width: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any BIGINT."""
    w = F.lit(int(width))
    return F.call_function("div", col - F.pmod(col, w), w)


def bucket_start(ts: Column, origin_ns: int, width_ns: int) -> Column:
    """Start of the half-open bucket [origin + k*width, origin + (k+1)*width) holding ``ts``."""
    offset = ts - F.lit(int(origin_ns))
    return F.lit(int(origin_ns)) + (offset - F.pmod(offset, F.lit(int(width_ns))))


def ns_to_seconds(ts: Column) -> Column:
    """Float seconds (lossy above microsecond precision, as any double)."""
    return ts.cast("double") / F.lit(1e9)


def ns_to_timestamp(ts: Column) -> Column:
    """Spark timestamp (microseconds), rounded toward the past."""
    return F.timestamp_micros(floor_div(ts, NS_PER_US))


def ns_to_day(ts: Column) -> Column:
    """UTC calendar date of a nanosecond instant (whatever the session time zone)."""
    return F.date_from_unix_date(floor_div(ts, NS_PER_DAY).cast("int"))


def day_start_ns(day: Column) -> Column:
    """Nanosecond instant of 00:00 UTC on ``day`` (whatever the session time zone)."""
    return F.unix_date(day).cast("long") * F.lit(NS_PER_DAY)


def format_ns_utc(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.fffffffff' in UTC, exactly nine fraction digits."""
    whole = F.date_format(ns_to_timestamp(ts), "yyyy-MM-dd HH:mm:ss")
    frac = F.lpad(F.pmod(ts, F.lit(NS_PER_S)).cast("string"), 9, "0")
    return F.concat(whole, F.lit("."), frac)


def parse_ns_utc(text: Column) -> Column:
    """Inverse of :func:`format_ns_utc`: nine-digit UTC text to nanoseconds."""
    whole = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", 1)
    frac = F.rpad(F.regexp_extract(text, r"\.(\d{1,9})$", 1), 9, "0")
    secs = F.unix_timestamp(whole, "yyyy-MM-dd HH:mm:ss")
    return secs * F.lit(NS_PER_S) + frac.cast("long")


_LOCAL_FORM = r"^(\d{4}-\d{2}-\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?(?:\.(\d{1,9}))?)?$"


def parse_local_ns(text: Column, zone: str = "UTC") -> Column:
    """Wall-clock text in ``zone`` to epoch nanoseconds, null when malformed.

    Accepted forms: 'YYYY-MM-DD', then optionally ' HH:MM' or ' HH:MM:SS',
    then optionally '.' and 1 to 9 fraction digits (fraction needs a time).
    """
    ok = text.rlike(_LOCAL_FORM)
    date_part = F.regexp_extract(text, _LOCAL_FORM, 1)
    hh = F.regexp_extract(text, _LOCAL_FORM, 2)
    mm = F.regexp_extract(text, _LOCAL_FORM, 3)
    ss = F.regexp_extract(text, _LOCAL_FORM, 4)
    frac = F.regexp_extract(text, _LOCAL_FORM, 5)
    hh = F.when(hh == "", F.lit("00")).otherwise(hh)
    mm = F.when(mm == "", F.lit("00")).otherwise(mm)
    ss = F.when(ss == "", F.lit("00")).otherwise(ss)
    wall = F.try_to_timestamp(
        F.concat(date_part, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    instant = F.to_utc_timestamp(wall, zone) if zone.upper() != "UTC" else wall
    frac_ns = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 9, "0").cast("long"))
    ns = F.unix_seconds(instant) * F.lit(NS_PER_S) + frac_ns
    return F.when(ok & wall.isNotNull(), ns)


def format_ns_local(ts: Column, zone: str = "UTC") -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' in ``zone``, milliseconds truncated toward the past."""
    stamp = ns_to_timestamp(ts)
    local = F.from_utc_timestamp(stamp, zone) if zone.upper() != "UTC" else stamp
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSS")

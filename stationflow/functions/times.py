"""Time parsing and calendar arithmetic that does not depend on the session zone.

Feeds publish times in a fixed UTC+08:00 local zone.  Dates and archive paths
are computed from epoch microseconds, so a job gives the same folders and
partitions whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.casts import fail_if_unconverted

# ISO-8601 with a UTC offset and an optional fraction of up to six digits.
OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Zoneless local text, parsed after the local offset is appended.
_ZONELESS_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
_ZONELESS_RE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_COMPACT_RE = r"^\d{14}$"

LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_HOURS = 8
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_SECOND = 1_000_000


def parse_offset_instant(c: Column) -> Column:
    """ISO-8601 text with offset to an instant; NULL if it does not parse."""
    return F.try_to_timestamp(c, F.lit(OFFSET_PATTERN))


def strict_offset_instant(c: Column, what: str) -> Column:
    return fail_if_unconverted(c, parse_offset_instant(c), what)


def lenient_request_instant(c: Column, offset: str = LOCAL_OFFSET) -> Column:
    """A response refresh time: honour an offset when present, else read it as local time."""
    zoned = parse_offset_instant(c)
    zoneless = F.when(
        c.rlike(_ZONELESS_RE),
        F.try_to_timestamp(F.concat(F.regexp_replace(c, "T", " "), F.lit(offset)), F.lit(_ZONELESS_PATTERN)))
    return F.coalesce(zoned, zoneless)


def parse_request_instant(c: Column, what: str = "updated_at", offset: str = LOCAL_OFFSET) -> Column:
    return fail_if_unconverted(c, lenient_request_instant(c, offset), what)


def lenient_compact_local(c: Column) -> Column:
    """'yyyyMMddHHmmss' digits to a zoneless timestamp; NULL if malformed or impossible."""
    t = c.cast("string")
    return F.when(t.rlike(_COMPACT_RE), F.try_make_timestamp_ntz(
        t.substr(1, 4).cast("int"), t.substr(5, 2).cast("int"), t.substr(7, 2).cast("int"),
        t.substr(9, 2).cast("int"), t.substr(11, 2).cast("int"), t.substr(13, 2).cast("int")))


def parse_compact_local(c: Column, what: str = "mday") -> Column:
    return fail_if_unconverted(c, lenient_compact_local(c), what)


def _shifted_micros(ts: Column, offset_hours: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)


def _day_of(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the fact tables' day partition)."""
    return _day_of(F.unix_micros(ts))


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in the feeds' local zone."""
    return _day_of(_shifted_micros(ts, offset_hours))


def local_time_path(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """'YYYY/MM/DD/YYYYMMDD_HHMMSS' of an instant in local time, fractions dropped."""
    micros = _shifted_micros(ts, offset_hours)
    day = _day_of(micros)
    secs = F.pmod(F.floor(micros / F.lit(_MICROS_PER_SECOND)), F.lit(86_400))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("int").cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyy/MM/dd"), F.lit("/"), F.date_format(day, "yyyyMMdd"),
                    F.lit("_"), hh, mm, ss)


def in_local_day(ts: Column, day: dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Whether an instant falls on a local day, as a range that file scans can skip by."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone(dt.timedelta(hours=offset_hours)))
    return (ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1)))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS+00' of an instant, with 3 digits of a fraction, or 6 if needed, unless it is zero."""
    micros = F.unix_micros(ts)
    secs = F.pmod(F.floor(micros / F.lit(_MICROS_PER_SECOND)), F.lit(86_400))
    two = lambda x: F.lpad(F.floor(x).cast("string"), 2, "0")
    clock = F.concat_ws(":", two(secs / 3600), two(secs % 3600 / 60), two(secs % 60))
    rest = F.lpad(F.pmod(micros, F.lit(_MICROS_PER_SECOND)).cast("string"), 6, "0")
    fraction = F.when(rest == "000000", "").otherwise(F.concat(F.lit("."), F.regexp_replace(rest, "000$", "")))
    return F.concat(_day_of(micros).cast("string"), F.lit(" "), clock, fraction, F.lit("+00"))

"""Deterministic 64-bit surrogate keys.

A key is the first 64 bits of the MD5 digest of a delimited key text, read
as a signed long.  It is deterministic across rebuilds, NULL when any part is
NULL, and can be recomputed by any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant_key_text(*parts: Column) -> Column:
    """Delimited key text; instants enter as epoch microseconds. NULL if any part is NULL."""
    texts = []
    for i, p in enumerate(parts):
        if i:
            texts.append(F.lit(":"))
        texts.append(p.cast("string"))
    return F.concat(*texts)


def fingerprint64(text: Column) -> Column:
    """Signed 64-bit key from the leading 16 hex digits of MD5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")


def station_instant_key(station: Column, instant: Column) -> Column:
    """Key of one station at one instant, as used by both fact tables."""
    return fingerprint64(instant_key_text(station, F.unix_micros(instant)))


def wide_station_key(station: Column, instant: Column) -> Column:
    """A 128-bit key of a station at an instant, as 32 hex digits: the station number, then the epoch microseconds.

    Both are held in full, so different pairs never share a key.  NULL if either is NULL.
    """
    digits = lambda x: F.lpad(F.hex(x), 16, "0")
    return F.concat(digits(station), digits(F.unix_micros(instant)))

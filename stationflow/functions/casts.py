"""Strict and lenient numeric conversion of raw text leaves.

Raw feeds carry every leaf as text (numbers may arrive quoted or bare), so
staging converts explicitly.  A strict conversion fails the job on text that
does not convert; a lenient one yields NULL and lets the caller flag it.
Neither depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds mark missing measurements in-band with this value.
MISSING_SENTINEL = -99
MISSING_TEXT = "-99"


def to_long(c: Column) -> Column:
    """Text to long: plain integers, or integral decimals such as '-99.0'; NULL otherwise."""
    as_long = c.try_cast("long")
    as_dec = c.try_cast("decimal(38,9)")
    integral = as_dec == F.floor(as_dec)
    return F.coalesce(as_long, F.when(integral, as_dec.try_cast("long")))


def to_double(c: Column) -> Column:
    """Text to double; NULL when the text is not a number."""
    return c.try_cast("double")


def fail_if_unconverted(raw: Column, converted: Column, what: str) -> Column:
    """``converted``, or a job failure naming ``what`` when non-null input did not convert."""
    return F.when(raw.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot convert {what}: '"), raw.cast("string"), F.lit("'")))
                  ).otherwise(converted)


def strict_long(c: Column, what: str) -> Column:
    """Integer conversion that fails the job on non-null text that does not convert."""
    return fail_if_unconverted(c, to_long(c), what)


def strict_double(c: Column, what: str) -> Column:
    """Float conversion that fails the job on non-null text that does not convert."""
    return fail_if_unconverted(c, to_double(c), what)


def lenient_long(c: Column) -> tuple[Column, Column]:
    """(value, bad) where bad marks non-null text that did not convert."""
    v = to_long(c)
    return v, c.isNotNull() & v.isNull()


def lenient_double(c: Column) -> tuple[Column, Column]:
    v = to_double(c)
    return v, c.isNotNull() & v.isNull()


def null_sentinel(converted: Column) -> Column:
    """NULL where a converted number equals the missing-value sentinel (so '-99.0' too)."""
    return F.when(converted == F.lit(MISSING_SENTINEL), F.lit(None)).otherwise(converted)


def null_text_sentinel(c: Column) -> Column:
    """NULL where the text is exactly the sentinel; '-99.0' survives."""
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None)).otherwise(c)

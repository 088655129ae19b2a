"""The 64-bit FarmHash fingerprint of short texts, as column arithmetic.

Warehouses that key rows with this fingerprint get the same keys here.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The algorithm's constants for texts of this length, as signed numbers.
K1, K2 = (x - (1 << 64) for x in (0xB492B66FBE98F273, 0x9AE16A3B2F90404F))


@contextmanager
def _wrapping(spark: SparkSession) -> Iterator[None]:
    """Sums and products made here keep their low 64 bits instead of failing when they overflow."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def _rotate(x: Column, bits: int) -> Column:
    return F.shiftrightunsigned(x, bits).bitwiseOR(F.shiftleft(x, 64 - bits))


def _fold(x: Column) -> Column:
    return x.bitwiseXOR(F.shiftrightunsigned(x, 47))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the fingerprint of the column ``text`` as a signed long.

    ``text`` holds ASCII texts of 8 to 64 characters, as keys are; NULL and other lengths give NULL.
    """
    n = F.length(text)

    def number(at: Column | int) -> Column:
        """The eight bytes from ``at`` (counted from 0) as a little-endian number."""
        eight = F.substring(F.col(text), F.lit(at) + 1 if isinstance(at, int) else at + 1, F.lit(8))
        return F.conv(F.hex(F.reverse(eight)), 16, -10).cast("long")

    def mixed(u: Column, v: Column) -> Column:
        a = _fold(u.bitwiseXOR(v) * F.col("_mul"))
        return _fold(v.bitwiseXOR(a) * F.col("_mul")) * F.col("_mul")

    steps = [
        {"_mul": F.lit(K2) + n * 2, "_s0": number(0), "_s8": number(8), "_e8": number(n - 8), "_e16": number(n - 16)},
        # Up to 16 characters.
        {"_a": F.col("_s0") + F.lit(K2)},
        {"_short": mixed(_rotate(F.col("_e8"), 37) * F.col("_mul") + F.col("_a"), (_rotate(F.col("_a"), 25) + F.col("_e8")) * F.col("_mul"))},
    ]
    with _wrapping(df.sparkSession):
        # More than 16 characters begin alike, but for the first factor.
        steps += [
            {"_a": F.col("_s0") * F.when(n <= 32, F.lit(K1)).otherwise(F.lit(K2)), "_c": F.col("_e8") * F.col("_mul"), "_d": F.col("_e16") * F.lit(K2)},
            {"_y": _rotate(F.col("_a") + F.col("_s8"), 43) + _rotate(F.col("_c"), 30) + F.col("_d"),
             "_v": F.col("_a") + _rotate(F.col("_s8") + F.lit(K2), 18) + F.col("_c")},
            {"_z": mixed(F.col("_y"), F.col("_v"))},
            # More than 32 take the middle in as well.
            {"_e": number(16) * F.col("_mul"), "_f": number(24), "_g": (F.col("_y") + number(n - 32)) * F.col("_mul"),
             "_h": (F.col("_z") + number(n - 24)) * F.col("_mul")},
            {"_long": mixed(_rotate(F.col("_e") + F.col("_f"), 43) + _rotate(F.col("_g"), 30) + F.col("_h"),
                            F.col("_e") + _rotate(F.col("_f") + F.col("_a"), 18) + F.col("_g"))},
        ]
        done = df
        for step in steps:
            done = done.withColumns(step)
        return done.select(*df.columns, F.when(n.between(8, 16), F.col("_short")).when(n.between(17, 32), F.col("_z"))
                           .when(n.between(33, 64), F.col("_long")).alias(out))

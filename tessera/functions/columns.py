"""Scalar column expressions shared by the operators."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Smallest positive double step above 1.0; floors the MAPE denominator.
MACHINE_EPSILON = sys.float_info.epsilon

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Reference a column whose name may hold spaces or dots."""
    return F.col(f"`{name}`")


def clean_double(c) -> Column:
    """A floating column with NaN turned into NULL, so aggregates skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in the floating columns of ``df`` (or the given ones)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[
        clean_double(quoted(f.name)).cast(f.dataType).alias(f.name) if f.name in targets else quoted(f.name)
        for f in df.schema.fields])


def is_missing(c, dtype=None) -> Column:
    """True for NULL, and for NaN in floating columns."""
    c = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame, floating_only: bool = False) -> list[str]:
    kinds = (T.DoubleType, T.FloatType) if floating_only else NUMERIC_TYPES
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strict_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else (blank, junk,
    impossible dates, extra characters) gives NULL."""
    text = col(text)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def strict_midnight(text) -> Column:
    """``yyyy-MM-dd`` text as a naive timestamp at midnight, NULL when invalid."""
    return strict_date(text).cast(T.TimestampNTZType())


def fixed2(c) -> Column:
    """A number as text with exactly two decimals, halves rounded away from
    zero, no thousands separator."""
    return F.round(col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def seeded_hash(seed: int, *keys) -> Column:
    """A 64-bit hash of ``keys`` salted with ``seed``: a reproducible random
    order that does not depend on partitioning or file order."""
    return F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])


MICROS_PER_DAY = 86_400_000_000


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, computed from
    its calendar fields so no session time zone takes part."""
    c = col(c)
    seconds = F.date_part(F.lit("SECOND"), c).cast("decimal(10,6)")
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def micros_to_ntz(m) -> Column:
    """Inverse of :func:`ntz_micros`: a naive timestamp from microseconds."""
    m = col(m).cast("bigint")
    days = F.floor(m / F.lit(MICROS_PER_DAY)).cast("int")
    rest = m - days.cast("bigint") * F.lit(MICROS_PER_DAY)
    day = F.date_from_unix_date(days)
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = ((rest % F.lit(60_000_000)).cast("decimal(16,6)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)

"""Column expressions shared by the operators.

All are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=_UTC)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division rounding toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def ratio2(num: str | Column, den: str | Column, precision: int = 10) -> Column:
    """Exact quotient ``num / den`` rounded half away from zero to 2 places.

    Both inputs are integers.  The rounding is done in integer hundredths,
    ``(200|a| + b) div 2b``, so it never suffers from binary floating point
    or from the extra digits Spark keeps in decimal averages.  NULL when the
    divisor is NULL or not positive.  The result is ``decimal(precision, 2)``.
    """
    a = col(num).cast("long")
    b = col(den).cast("long")
    hundredths = F.signum(a).cast("long") * idiv(F.abs(a) * 200 + b, b * 2)
    value = (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")
    return F.when(b > 0, value)


def as_fraction(value: float | str | Decimal | Fraction) -> Fraction:
    """Exact rational value of a threshold parameter (0.30 is 3/10, not a binary float)."""
    if isinstance(value, Fraction):
        return value
    return Fraction(Decimal(str(value)))


def is_not(c: str | Column, label: str) -> Column:
    """True unless the value is exactly ``label``; NULL counts as different."""
    return ~col(c).eqNullSafe(F.lit(label))


def is_revenue(status: str | Column = "status") -> Column:
    """An enrollment earns revenue unless its status is exactly 'cancelada'."""
    return is_not(status, "cancelada")


def month_text(d: str | Column) -> Column:
    """Month of a date as text, e.g. '2024-03'."""
    return F.date_format(col(d), "yyyy-MM")


def utc_instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an exact UTC instant, whatever the session time zone.

    A date means its 00:00 UTC; a naive datetime or ISO string is read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_UTC)
    micros = (value - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_midnight(d: str | Column) -> Column:
    """00:00 UTC of a date column, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("long") * 86400)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def distinct_ids(df: DataFrame, *columns: str, key: str = "id") -> DataFrame:
    """One row per id, keeping ``key`` and the given columns (all when none given).

    Tables that may hold identical copies of a row (enrollments, progress,
    the change feed) are reduced to one copy before anything is counted or
    summed.  Because copies are identical, a DISTINCT over the id and the
    columns a report needs is exact; it plans as a hash aggregation with no
    buffers, so copies collapse map-side before the shuffle, and only the
    needed columns are read.
    """
    if not columns:
        return df.distinct()
    return df.select(key, *[c for c in columns if c != key]).distinct()


def draw(seed: int, field: str, key: Column, low: int, high: int) -> Column:
    """Reproducible uniform integer in [low, high] for one row.

    Derived from a hash of (seed, field, key), so the value depends only on
    the row's key, never on partitioning or task order.
    """
    span = high - low + 1
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(span)) + F.lit(low)


def draw_unit(seed: int, field: str, key: Column) -> Column:
    """Reproducible uniform double in [0, 1) for one row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(1 << 30)).cast("double") / float(1 << 30)

"""Date rules: compact integer dates, calendar months and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(c: Column) -> tuple[Column, Column, Column]:
    """Year, month and day digits of a ``yyyyMMdd`` integer, by integer arithmetic
    (several times cheaper than formatting and parsing text)."""
    year = F.call_function("div", c, F.lit(10_000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    return year, month, (c % 100).cast("int")


def _try_date(c: Column) -> Column:
    year, month, day = _parts(c)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def int_to_date(c: Column, on_invalid: str = "raise") -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    NULL, zero, negative and values without exactly eight digits give NULL.
    An eight-digit value that names no calendar day (``20130229``) fails the
    job by default (``make_date`` raises under ANSI mode, and a NULL from it
    raises otherwise); ``on_invalid="null"`` turns it into NULL instead.
    """
    if on_invalid == "raise":
        made = F.make_date(*_parts(c))
        failed = F.raise_error(F.concat(F.lit("not a calendar date: "), c.cast("string")))
        parsed = F.when(made.isNull(), failed.cast("date")).otherwise(made)
    else:
        parsed = _try_date(c)
    return F.when(c.between(10_000_000, 99_999_999), parsed)


def is_valid_int_date(c: Column) -> Column:
    """True when ``c`` is an eight-digit positive integer naming a real day."""
    return c.between(10_000_000, 99_999_999) & _try_date(c).isNotNull()


def null_if_after(c: Column, bound: _dt.date | _dt.datetime) -> Column:
    """NULL when the value lies after ``bound``; earlier values are kept unchecked."""
    return F.when(c > F.lit(bound), F.lit(None)).otherwise(c)


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(c, "month")


def month_diff(a: Column, b: Column) -> Column:
    """Calendar months from ``a`` to ``b``: 12 * year difference + month difference."""
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def whole_years(born: Column, on: _dt.date) -> Column:
    """Completed years of age on the day ``on``; NULL without a birth date."""
    ref = F.lit(on)
    before_birthday = ((F.month(ref) < F.month(born))
                       | ((F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))))
    return F.year(ref) - F.year(born) - F.when(before_birthday, 1).otherwise(0)

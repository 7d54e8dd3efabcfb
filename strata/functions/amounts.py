"""Repair of order-line amount and price.

Both rules read the raw amount ``s``, quantity ``q`` and price ``p``; they
must be evaluated side by side in one projection, never one feeding the other.
Comparisons keep SQL's three-valued logic: a comparison with NULL is not
true, so a positive amount survives a NULL price or quantity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repaired_sales(s: Column, q: Column, p: Column) -> Column:
    """Amount: ``|p| * q`` when the amount is missing, not positive or inconsistent."""
    expected = F.abs(p) * q
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repaired_price(s: Column, q: Column, p: Column) -> Column:
    """Price: the raw amount divided by quantity, truncated toward zero, when the
    price is missing or not positive; NULL when quantity is zero or NULL."""
    derived = _int_div(s, F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as an ``int``."""
    return F.call_function("div", a, b).cast("int")

"""Splitting and aligning business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_id(prd_key: Column) -> Column:
    """Category id: the first five characters of the product key with ``-`` as ``_``."""
    return F.replace(F.substring(prd_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column, on_short: str = "raise") -> Column:
    """Product number: the key from character 7 on, without trailing spaces.

    The number keeps its own hyphens, so the split is positional.  A key
    shorter than six characters (trailing spaces excluded) has no category
    prefix; by default that fails the job, ``on_short="null"`` gives NULL.
    """
    trimmed = F.rtrim(prd_key)
    short = prd_key.isNotNull() & (F.length(trimmed) < 6)
    bad = (F.raise_error(F.concat(F.lit("product key too short to split: "), prd_key))
           if on_short == "raise" else F.lit(None))
    return F.when(short, bad.cast("string")).otherwise(F.substring(trimmed, 7, 1 << 30))


def align_customer_number(cid: Column, keep_unmarked: bool = False) -> Column:
    """Align an ERP customer number to the CRM form.

    From the first ``AW`` (any case) on, at most ``n`` characters, ``n`` being
    the length without trailing spaces.  Without the marker the value loses
    its last character, as the source system's slicing does;
    ``keep_unmarked=True`` keeps it whole instead.
    """
    i = F.instr(F.upper(cid), "AW")
    n = F.length(F.rtrim(cid))
    unmarked = cid if keep_unmarked else F.substring(cid, F.lit(1), F.greatest(n - 1, F.lit(0)))
    return F.when(i > 0, F.substring(cid, i, n)).otherwise(unmarked)


def remove_hyphens(c: Column) -> Column:
    return F.replace(c, F.lit("-"), F.lit(""))

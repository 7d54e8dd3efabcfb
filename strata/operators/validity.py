"""Validity ranges of versioned rows (type-2 history)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.surrogate import with_dense_key


def next_in_order(df: DataFrame, key: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` under ``order``
    (NULL for the last row of each key; NULL keys form one group).

    Equivalent to ``lead(value) over (partition by key order by ...)``, but
    without gathering a key's rows into one task: all rows are numbered 1..N
    in (key, order) order by range partitioning, and each row is joined to
    the row numbered one higher, which is its successor when it has the same
    key.  That join is on a unique number, so it spreads evenly however many
    rows one key (or the NULL key) holds.
    """
    numbered = with_dense_key(df.withColumn("_value", value), "_seq",
                              [F.col(key).asc_nulls_first(), *order])
    successors = numbered.select(F.col(key).alias("_next_key"), (F.col("_seq") - 1).alias("_next_of"),
                                 F.col("_value").alias(name))
    joined = numbered.join(successors, (F.col("_seq") == F.col("_next_of"))
                           & F.col(key).eqNullSafe(F.col("_next_key")), "left")
    return joined.select(*df.columns, name)


def derive_end_dates(df: DataFrame, key: str, order: list[Column], start_date: Column,
                     end_name: str) -> DataFrame:
    """Close each version the day before the next version of its key starts.

    Versions of one key are ordered by ``order``; ``start_date`` is the
    version's start as a date.  The last version gets a NULL end (open).
    """
    with_next = next_in_order(df, key, order, start_date, "_next_start")
    return with_next.withColumn(end_name, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Rows whose validity range is still open (NULL end)."""
    return df.filter(F.col(end_col).isNull())

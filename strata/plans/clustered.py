"""The sales fact laid out for filters on date, product or customer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import with_dense_key
from strata.plans.gold import FACT_COLUMNS
from strata.plans.jobs import over_folder

FILTERED = ["order_date", "product_key", "customer_key"]
BLOCK_ROWS = 1_000_000  # rows of a separately readable block: one file, sorted along the curve
BITS = 4                # each filtered column is cut into 2 ** BITS ranges of about equally many rows


def _range_of(column: str, limits: list[float]) -> Column:
    """Which of the ranges between ``limits`` a value lies in; NULL goes to the first."""
    value = F.unix_date(column) if column.endswith("date") else F.col(column)
    return sum((F.when(value > limit, 1).otherwise(0) for limit in limits), F.lit(0))


def interleaved(columns: list[Column], bits: int = BITS) -> Column:
    """One number from several, taking their bits in turn from the highest: a position on a Z-order curve."""
    place = F.lit(0)
    for bit in range(bits - 1, -1, -1):
        for c in columns:
            place = place * 2 + F.shiftright(c, bit).bitwiseAND(F.lit(1))
    return place


def cluster(df: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS, bits: int = BITS) -> DataFrame:
    """``df`` in blocks of about ``block_rows`` rows that each cover a small range of every one of ``columns``.

    Range limits come from quantiles, so a very common value takes up ranges of its own and is split by the other
    columns.  A hash of the row orders what shares a place, which spreads equal rows.
    """
    numeric = df.select(*[(F.unix_date(c) if c.endswith("date") else F.col(c)).cast("double").alias(c) for c in columns])
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = numeric.approxQuantile(columns, shares, 0.005)
    blocks = max(1, math.ceil(df.count() / block_rows))
    place = interleaved([_range_of(c, found) for c, found in zip(columns, limits)], bits)
    placed = df.withColumn("_place", place)
    return placed.repartitionByRange(blocks, "_place", F.xxhash64(*df.columns)).sortWithinPartitions("_place", *columns).drop("_place")


def block_shares(stored: DataFrame, columns: list[str]) -> DataFrame:
    """``column, blocks, share_read``: the part of the blocks that a filter for one value reads, averaged over all values.

    A block is read when the value lies between its smallest and its largest.  The values are numbered in order, so each
    block's number of values follows from two lookups.
    """
    out = None
    for c in columns:
        per_block = stored.groupBy(F.input_file_name().alias("file")).agg(F.min(c).alias("low"), F.max(c).alias("high"))
        values = with_dense_key(stored.select(F.col(c).alias("value")).filter("value IS NOT NULL").distinct(), "n", [F.col("value").asc()])
        low, high = (values.select(F.col("value").alias(x), F.col("n").alias(f"n_{x}")) for x in ("low", "high"))
        covered = per_block.join(low, "low", "left").join(high, "high", "left").agg(
            F.count(F.lit(1)).alias("blocks"), F.sum(F.col("n_high") - F.col("n_low") + 1).alias("hits"), F.max("n_high").alias("values"))
        row = covered.select(F.lit(c).alias("column"), "blocks", (F.col("hits") / F.col("blocks") / F.col("values")).alias("share_read"))
        out = row if out is None else out.unionByName(row)
    return out


@over_folder
def fact_sales_clustered(w, block_rows: int = BLOCK_ROWS):
    """The sales fact read back from a table in which a filter on one date, product or customer skips most blocks.

    Replaces the stored table and the report of the share of blocks that each filter reads (``report/clustering``).
    """
    stored = w.table("gold", "fact_sales_clustered").replace(cluster(w.fact_sales, FILTERED, block_rows))
    w.table("report", "clustering").publish(block_shares(stored, FILTERED))
    return stored.select(*FACT_COLUMNS)

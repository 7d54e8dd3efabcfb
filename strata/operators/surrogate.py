"""Dense, ordered surrogate keys without a single-partition window.

``row_number() over (order by ...)`` moves every row into one task.  Here the
rows are range-partitioned on the sort order and sorted inside each
partition; each row's position in its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low bits).  Per-partition counts form a table with one row per
partition, whose running sum gives each partition's offset; that table is
broadcast (its size is the partition count) and added to the local position.

The numbered rows are written to the session's checkpoint folder before the
counts are taken, so the offsets and positions come from the same stored rows
even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

_POSITION_BITS = 33


def with_dense_key(df: DataFrame, name: str, order: list[Column],
                   partitions: int | None = None, keep_part: bool = False) -> DataFrame:
    """Add ``name``: 1..N without gaps, following ``order``.

    ``order`` should be total (tie-break on every column that can differ);
    rows equal under it are interchangeable copies.  ``keep_part=True`` also
    keeps ``_part``, the range partition each row was numbered in.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_pos", F.monotonically_increasing_id()), name)
    ranged = (ranged
              .withColumn("_part", F.shiftright(F.col("_pos"), _POSITION_BITS))
              .withColumn("_local", (F.col("_pos") - F.shiftleft(F.col("_part"), _POSITION_BITS)) + 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_part", "_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    cols = list(df.columns) + (["_part"] if keep_part else [])
    return numbered.select((F.col("_offset") + F.col("_local")).cast("long").alias(name), *cols)


def with_ntile(df: DataFrame, name: str, order: list[Column], groups: int) -> DataFrame:
    """Split rows into ``groups`` ordered groups whose sizes differ by at most
    one, larger groups first (the ``ntile`` rule), without a global window."""
    numbered = with_dense_key(df, "_row", order)
    total = numbered.count()
    q, r = divmod(total, groups)
    row = F.col("_row")
    big = r * (q + 1)
    group = (F.when(row <= big, F.floor((row - 1) / (q + 1)) + 1)
             .otherwise(F.lit(r) + F.floor((row - big - 1) / F.lit(max(q, 1))) + 1))
    return numbered.withColumn(name, group.cast("int")).drop("_row")


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1..n within each ``group`` (NULL groups together), following ``order``.

    Like ``row_number() over (partition by group order by ...)`` but without
    gathering a group into one task: rows are numbered 1..N globally in
    (group, order) order, and each group's first number is subtracted.  A
    group's rows are contiguous in that order, so they span one or more
    range partitions; the first numbers are found per (partition, group) and
    joined back on (partition, group), which splits a group holding most of
    the rows (or the NULL group) over all the partitions it spans.
    """
    g = F.col(group)
    numbered = with_dense_key(df, "_seq", [g.asc_nulls_first(), *order], keep_part=True)
    local = numbered.groupBy("_part", g.alias("_lg")).agg(F.min("_seq").alias("_local_first"))
    firsts = local.groupBy(F.col("_lg").alias("_fg")).agg(F.min("_local_first").alias("_first"))
    lookup = (local.join(firsts, F.col("_lg").eqNullSafe(F.col("_fg")))
              .select(F.col("_part").alias("_lp"), "_lg", "_first"))
    joined = numbered.join(lookup, (F.col("_part") == F.col("_lp")) & g.eqNullSafe(F.col("_lg")))
    return joined.select(*df.columns, (F.col("_seq") - F.col("_first") + 1).cast("int").alias(name))

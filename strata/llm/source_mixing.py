"""Mixing document sources to target weights.

Words are summed per source, targets follow from the weights, and each document is taken
floor(rate) times plus one more copy when its hash falls below the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.operators.surrogate import with_dense_key

HASH_BINS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, NULL last, take ``weights`` in turn and share the total of all
    sizes.  No target exceeds ``max_repeats`` times its source; the excess is shared again by weight.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    position = F.pmod(F.col("_n") - 1, F.lit(len(weights))).cast("int")
    weighted = materialize(
        with_dense_key(totals, "_n", [F.col("source").asc_nulls_last()])
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats).drop("_n"), "source-weights")
    total = float(weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:  # ends when no further source reaches its limit
        full = F.col("cap") <= F.col("weight") * level
        capped, open_weight = weighted.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
                                           F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (total - (capped or 0.0)) / open_weight) if open_weight else level
    return weighted.select("source", "source_size",
                           F.least(F.col("cap"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, size: Column, identity: list[Column], weights: list[float] = (5, 2, 1),
                max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``docs`` has a ``source`` column; NULL is a source of its own.  ``identity`` are the columns that
    tell rows apart: they seed each row's draw, so reruns agree on any partitioning, and repeated
    rows draw alike.  The draw is compared with the source's fraction after both are ranked by words:
    the cut is the hash bin at which the words below it come closest to the fraction, which keeps
    small sources near their target too.  Rows of size 0 take their whole copies only.
    """
    drawn = docs.withColumns({"size": size, "_bin": F.pmod(F.xxhash64(*identity, F.lit(seed)), F.lit(HASH_BINS))})
    bins = materialize(drawn.groupBy("source", "_bin").agg(F.sum("size").alias("size")), "mix-bins")
    targets = source_targets(bins, list(weights), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("_rate", rate).withColumnRenamed("source", "_s")
    below = Window.partitionBy("_s").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (F.col("_rate") - F.floor("_rate")) * F.col("source_size")
    cuts = (bins.join(rates, F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("_miss", F.abs(F.sum("size").over(below) - wanted))
            .filter(F.col("_miss") < wanted)  # taking none at all misses by ``wanted``
            .groupBy(F.col("_s").alias("_c")).agg(F.min_by("_bin", F.struct("_miss", "_bin")).alias("_cut")))
    # Stored, so that the planner knows its size: few sources are broadcast and the texts stay in place.
    plan = materialize(rates.join(cuts, F.col("_s").eqNullSafe(F.col("_c")), "left")
                       .select("_s", "source_size", "target", F.floor("_rate").cast("int").alias("_whole"),
                               F.coalesce("_cut", F.lit(-1)).alias("_cut")), "mix-plan")
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("_s")))
    copies = F.col("_whole") + (F.col("_bin") <= F.col("_cut")).cast("int")
    return joined.withColumn("copies", copies).drop("_s", "_bin", "_whole", "_cut")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies")))).filter(
        "_copy < copies").drop("_copy")

"""What changed between two versions of a table, repeated rows counted, and applying it.

Rows have no identity of their own, so a change is a content that occurs more often in one version than in the
other.  Versions are compared by 128-bit row hashes first: only contents whose counts differ are then looked at
column by column, which keeps the shuffle small when little changed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

REPEAT_BLOCK = 10_000


def _hashes(columns: list[str]) -> list[Column]:
    # The position of a NULL matters too: xxhash64 skips NULLs.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_h{seed}") for seed in (1, 2)]


def _signed(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    return (old.select(*columns, F.lit(1).cast("long").alias("_n"))
            .unionAll(new.select(*columns, F.lit(-1).cast("long").alias("_n"))))


def differing_counts(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Hashes of the contents that ``old`` and ``new`` hold a different number of times."""
    return (_signed(old, new, columns).select(*_hashes(columns), "_n").groupBy("_h1", "_h2")
            .agg(F.sum("_n").alias("_n")).filter("_n <> 0").select("_h1", "_h2"))


def table_changes(old: DataFrame, new: DataFrame, columns: list[str], key: list[Column]) -> DataFrame:
    """``change, copies`` and ``columns``, one row per content that occurs a different number of times.

    ``copies`` is the difference.  Surplus copies in ``old`` are 'update_before' and those in ``new`` 'update_after' if the
    other version has surplus copies with the same ``key``, none of it NULL; else they are 'delete' and 'insert'.
    NULL equals NULL within a content.
    """
    names = [f"_k{i}" for i in range(len(key))]
    both = _signed(old, new, columns).select("*", *_hashes(columns))
    # Stored first: when little changed, both versions then meet a small table without being shuffled.
    differing = materialize(differing_counts(old, new, columns), "differing-rows")
    found = (both.join(differing, ["_h1", "_h2"], "left_semi")
             .groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
             .select("*", *[k.alias(n) for k, n in zip(key, names)]))
    keyed = reduce(and_, [F.col(n).isNotNull() for n in names])
    sides = (found.filter(keyed).groupBy(*names).agg((F.min("_n") < 0).alias("_added"), (F.max("_n") > 0).alias("_removed"))
             .select(*names, (F.col("_added") & F.col("_removed")).alias("_updated")))
    # Rows without a full key are never updates; joined apart, they don't pile up in one task.
    judged = found.filter(keyed).join(sides, names).unionByName(found.filter(~keyed).withColumn("_updated", F.lit(False)))
    change = (F.when(F.col("_n") > 0, F.when(F.col("_updated"), "update_before").otherwise("delete"))
              .otherwise(F.when(F.col("_updated"), "update_after").otherwise("insert")))
    return judged.select(change.alias("change"), F.abs("_n").alias("copies"), *columns)


def signed_copies() -> Column:
    """A change's effect on the number of its content's copies."""
    return F.when(F.col("change").isin("delete", "update_before"), -F.col("copies")).otherwise(F.col("copies"))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Every row ``times`` times, without that column; made in blocks, so that no count is too large."""
    blocks = df.filter(F.col(times) > 0).withColumn("_block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(times) - 1) / REPEAT_BLOCK).cast("long"))))
    left = F.least(F.lit(REPEAT_BLOCK).cast("long"), F.col(times) - F.col("_block") * REPEAT_BLOCK)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), left))).drop("_block", "_copy", times)


def apply_changes(old: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``old`` after the ``changes``: the rows of untouched contents as they are, the others by their new counts."""
    touched = changes.select(*_hashes(columns))
    known = old.select(*columns, *_hashes(columns))
    counted = (known.join(touched, ["_h1", "_h2"], "left_semi").select(*columns, F.lit(1).cast("long").alias("_n"))
               .unionAll(changes.select(*columns, signed_copies())).groupBy(*columns).agg(F.sum("_n").alias("_n")))
    return known.join(touched, ["_h1", "_h2"], "left_anti").select(*columns).unionAll(repeat_rows(counted, "_n"))

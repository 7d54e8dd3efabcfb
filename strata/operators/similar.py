"""Joining texts to the ones that differ from them in a few characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def _without_characters(texts: DataFrame, text: str, removed: int) -> DataFrame:
    """Add ``_entry``, a hash of the text with up to ``removed`` characters left out: one row for each way to do so."""
    out = texts.withColumn("_left", F.col(text))
    for _ in range(removed):
        place = F.explode(F.sequence(F.lit(0), F.length("_left")))  # 0 leaves nothing out
        out = out.withColumn("_at", place).withColumn("_left", F.when(F.col("_at") == 0, F.col("_left")).otherwise(
            F.concat(F.substring("_left", F.lit(1), F.col("_at") - 1), F.substring("_left", F.col("_at") + 1, F.length("_left")))))
    return out.select(text, F.xxhash64("_left").alias("_entry")).distinct()


def nearest_texts(queries: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """``query, target, distance``: for each text of ``queries`` its nearest texts in ``targets``, all of them if equally near.

    The distance is the number of single-character insertions, deletions and replacements, at most ``most``.  Both
    inputs have one column; repeated texts count once and NULL matches nothing.

    Texts at distance d become equal after leaving out at most d characters of each, so an equi-join on such remains finds every
    pair.  The search starts at distance 0, and only texts without a match go on to the next distance.  A text has many such
    remains, far more than the size of its table suggests, so these joins shuffle and never broadcast.
    """
    q, t = (df.toDF(name).filter(F.col(name).isNotNull()).distinct() for df, name in ((queries, "query"), (targets, "target")))
    q, t = materialize(q, "similar-queries"), materialize(t, "similar-targets")
    found = None
    for distance in range(most + 1):
        left = q if found is None else q.join(found.select("query").hint("merge"), "query", "left_anti")
        pairs = _without_characters(left, "query", distance).join(
            _without_characters(t, "target", distance).hint("merge"), "_entry")
        near = (pairs.select("query", "target").distinct()
                .withColumn("distance", F.levenshtein("query", "target", distance)).filter(F.col("distance") == distance))
        near = materialize(near, "similar-pairs")
        found = near if found is None else found.unionByName(near)
    return found

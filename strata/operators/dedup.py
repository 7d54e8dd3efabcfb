"""Latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order``.

    ``order`` must be total over the columns that can differ (add tie-breaks),
    so the survivor does not depend on partitioning.  Written as
    ``row_number() = 1`` so Spark plans a WindowGroupLimit: every map task
    keeps only its best row per key before the shuffle, which also bounds the
    cost of a key that holds a large share of the rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))

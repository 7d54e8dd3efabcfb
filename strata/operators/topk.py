"""Top-k with ties at the boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str,
                    descending: bool = True, ties_name: str | None = None) -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly better ``value``) is at most k.

    Only distinct values are ranked: the per-value counts are aggregated with
    map-side combine, the k best values are taken with a distributed top-k,
    and their ranks (at most k rows) are broadcast back onto the rows.
    ``ties_name`` adds the number of rows sharing the value.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    best = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(order).limit(k))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (best.withColumn(rank_name, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int"))
             .filter(F.col(rank_name) <= k)
             .select(value, rank_name, *([F.col("_n").alias(ties_name)] if ties_name else [])))
    return df.join(F.broadcast(ranks), value)

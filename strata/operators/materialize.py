"""Cutting lineage by writing a table to the shared checkpoint folder.

A written Parquet table survives the loss of the executors that computed it,
keeps column pruning and filter pushdown for later readers, and carries file
statistics, so the planner can decide from the real size whether a later
join may broadcast it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_root


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Every call writes to a new folder of its own, so nothing existing is
    replaced.  ``compression`` is the Parquet codec, by default the session's.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/strata-tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)

"""Shared building blocks: bounded samples, hot-group tiles, group streaming, connected components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.materialize import materialize


SLICE_ROWS = 256  # texts that a Python worker holds as strings at once


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by the hash of ``key``.

    The choice depends on the rows alone, so reruns agree.  Repeated rows are chosen together.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))


def with_columns_from(df: DataFrame, text: str, schema: str, start: Callable[[], Callable[[list], list]],
                      drop: bool = True) -> DataFrame:
    """Add the columns of ``schema``, computed in Python from the column ``text``.

    ``start`` runs once per partition and returns a function from a batch's texts to one list or
    Arrow array per new column.  Other columns pass through as they are.  ``drop`` removes ``text``.
    """
    added = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name not in added.names and not (drop and f.name == text)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        compute, types = start(), to_arrow_schema(added).types
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            made = compute(batch.column(text).to_pylist())
            made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names + added.names)

    return df.mapInArrow(run, StructType([*kept, *added.fields]))


HEAVY_KEYS = 1000  # a key with more than this part of all rows is joined by broadcast: fewer than this many can be


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key`` of ``rows`` and in ``size`` its number of rows.

    A key with over a thousandth of all rows would fill a task of its own.  There are fewer than a thousand
    such keys, so they are broadcast and their rows stay where they are; the rest is joined by a shuffle.  NULL
    is a key like any other.  Both inputs should be stored tables, since each is read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    known, heavy = groups.withColumnRenamed(key, "_key"), F.col(size) * HEAVY_KEYS > total
    match, common = F.col(key).eqNullSafe(F.col("_key")), F.broadcast(known.filter(heavy))
    others = rows.join(common.select("_key"), match, "left_anti").join(known.filter(~heavy), match)
    return rows.join(common, match).unionByName(others).drop("_key")


FILTER_WORDS = 1 << 17  # 64-bit words of a membership filter: at most a few MB, whatever the input


def likely_members(df: DataFrame, value: Column, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose long ``value`` may be among the one column of ``members``; none of those is lost.

    The members' hashes are set in a bitmap of fixed size, which is broadcast, so that a following join
    shuffles few rows without a partner.  A full bitmap only stops saving work.
    """
    def place(x: Column) -> tuple[Column, Column]:
        spread = F.xxhash64(x)
        return F.pmod(spread, F.lit(FILTER_WORDS)), F.pmod(F.shiftright(spread, 20), F.lit(64)).cast("int")

    word, bit = place(F.col(members.columns[0]))
    bitmap = (members.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
              .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    word, bit = place(value)
    return (df.withColumns({"_at": word, "_bit": bit}).join(F.broadcast(bitmap), F.col("_at") == F.col("_word"))
            .filter(F.expr("(_bits & shiftleft(1L, _bit)) <> 0")).select(*df.columns))


def in_tiles(df: DataFrame, group: str, weight: Column, row_hash: Column, capacity: int, least: int = 0) -> DataFrame:
    """Split heavy groups so that any two of their rows still meet in one task.

    Adds ``task`` (the unit to process together) and ``tile``.  A group whose summed ``weight`` is
    within ``capacity`` is one tile.  A heavier one is hashed into n tiles, and each row is sent to
    the n pairings of its tile with every tile, its own included.  Groups below the weight ``least`` are left out.
    """
    summed = df.groupBy(group).agg(F.sum(weight).alias("_total"))
    totals = ((summed.filter(F.col("_total") >= least) if least else summed)
              .select(F.col(group).alias("_g"), F.ceil(F.col("_total") / capacity).cast("int").alias("_n")))
    return paired_tiles(df.join(totals, df[group] == F.col("_g")), group, F.greatest("_n", F.lit(1)), row_hash).drop("_g", "_n")


def paired_tiles(df: DataFrame, group: str, tiles: Column, row_hash: Column) -> DataFrame:
    """Hash each ``group`` into its number of ``tiles`` and send every row to all pairings of its tile, as ``in_tiles`` does."""
    tiled = df.withColumn("_tiles", tiles).withColumn("tile", F.pmod(row_hash, F.col("_tiles")).cast("int"))
    paired = tiled.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    task = F.xxhash64(F.col(group), F.least("tile", "_other"), F.greatest("tile", "_other"))
    return paired.withColumn("task", task).drop("_tiles", "_other")


def map_tasks(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each ``task``, many small tasks per Arrow batch.

    Rows are shuffled and sorted on ``task``, so one partition streams through Python and only the
    task at hand is held in memory.
    """
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            key = batch["task"].to_numpy()
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            done = []
            if held and held[0]["task"].iat[0] != key[0]:
                done.append(fn(pd.concat(held, ignore_index=True)))
                held = []
            for start, end in zip(starts, np.r_[starts[1:], len(key)]):
                part = batch.iloc[start:end]
                if end == len(key):
                    held.append(part)
                elif held:
                    done.append(fn(pd.concat([*held, part], ignore_index=True)))
                    held = []
                else:
                    done.append(fn(part.reset_index(drop=True)))
            done = [x for x in done if x is not None and len(x)]
            if done:
                yield pd.concat(done, ignore_index=True)
        if held:
            last = fn(pd.concat(held, ignore_index=True))
            if last is not None and len(last):
                yield last

    return df.repartition("task").sortWithinPartitions("task").mapInPandas(stream, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with edges ``(a, b)`` of long node ids.

    Returns ``(node, root)`` for every node that has an edge to another; ``root`` is the smallest
    node of its component.  Each round points neighbours at the smallest node seen on both sides
    (large star, then small star) until the edges no longer change.  Rounds are stored tables, so a
    lost executor costs one round at most, and no node's neighbours are gathered into one row.
    """
    current = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .distinct(), "components")
    seen = None
    while True:
        state = current.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(state) == seen or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                current.select("v", "v").distinct())
        seen = tuple(state)
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        parents = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(parents, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(parents)
        current = materialize(small.filter("u <> v").distinct(), "components")

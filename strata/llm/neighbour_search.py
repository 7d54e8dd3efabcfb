"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves over shifted grids,
each cut into ranges of about equally many rows.  In every ordering a query meets the rows next to it;
the merged and reranked windows give its first neighbours.  High-dimensional vectors can have nearer ones
elsewhere on the curves, so the search then widens to every range whose bounding cone could hold a
vector nearer than the worst neighbour so far.  Ranges that cannot are skipped without loss.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.grouping import map_tasks
from strata.llm.vectors import has_direction, lengths_of, matrix, sample_matrix, unit_rows
from strata.operators.materialize import materialize

DIMENSIONS, BITS, TIE_BITS = 6, 8, 14  # a curve position has DIMENSIONS * BITS + TIE_BITS bits
RANGE_ROWS = 8192
QUERY_BLOCK = 20_000
PAIRS = 1 << 16    # candidate pairs whose exact cosines are taken at once
ROUNDING = 1e-9    # far above the rounding error of a product of unit vectors
FOUND = "query_id long, vec_id long, score double"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with ``bits`` bits per dimension.

    Follows the transpose form published by J. Skilling (Programming the Hilbert curve, 2004).
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(len(x)):
            inverted = (x[axis] & level) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = (index << 1) | ((x[axis] >> bit) & 1)
    return index


@dataclass
class Curves:
    """Projection and grid of several shifted curves."""
    projection: np.ndarray
    low: np.ndarray
    width: np.ndarray
    shifts: np.ndarray

    def positions(self, units: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Positions (curves x rows); ``ties`` spreads rows that share a grid cell."""
        place = ((units @ self.projection) - self.low) / self.width
        cells = [np.clip((place + s) / 2 * (1 << BITS), 0, (1 << BITS) - 1) for s in self.shifts]
        return np.stack([(hilbert_index(c.astype(np.int64), BITS) << TIE_BITS) | ties for c in cells])


def fit_curves(sample: np.ndarray, curves: int, seed: int = 9) -> Curves:
    """Curves from a sample of unit vectors."""
    _, _, axes = np.linalg.svd(sample - sample.mean(0), full_matrices=False)
    projection = axes[:DIMENSIONS].T
    place = sample @ projection
    low, rng = place.min(0), np.random.default_rng(seed)
    width = np.maximum(place.max(0) - low, 1e-9)
    return Curves(projection, low, width, rng.random((curves, projection.shape[1])))


def best_of(queries: np.ndarray, query_ids, vectors: np.ndarray, ids, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query; ties go to the smaller id, a query's own id is left out.

    Products of unit vectors choose candidates: all within rounding error of the best ``k`` and the query itself.  Their
    cosines are then taken from the original vectors, so that any number of ties is settled by id.
    """
    found, units, lengths = [], unit_rows(vectors), np.linalg.norm(vectors, axis=1)
    last = min(len(vectors), k + 1) - 1
    for begin in range(0, len(queries), 512):
        part = queries[begin:begin + 512]
        near = unit_rows(part) @ units.T
        least = -np.partition(-near, last, axis=1)[:, last]
        a, b = np.nonzero(near >= least[:, None] - ROUNDING)
        norms = np.linalg.norm(part, axis=1)
        score = np.concatenate([(part[a[i:i + PAIRS]] * vectors[b[i:i + PAIRS]]).sum(1) for i in range(0, len(a), PAIRS)])
        found.append(_first(pd.DataFrame({"query_id": np.asarray(query_ids)[begin + a], "vec_id": ids[b], "score": score / (norms[a] * lengths[b])}), k))
    return pd.concat(found)


def _first(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows.groupby("query_id").head(k)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different neighbours of every query, ranked from 1."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(table: DataFrame, vec_id: str, vector: str, is_query, k: int = 5, curves: int = 4,
                       window: int = 256, sample_rows: int = 20_000, widen: bool = True) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest cosine for each row where ``is_query`` holds.

    Ties go to the smaller id; a query's own id is no neighbour.  Vectors that are NULL, zero or not finite take no
    part, nor do rows without an id.  Vectors of different lengths have no cosine: each length is searched by itself.
    Of several rows with one id the best counts as a neighbour, and per length the smallest vector asks.  Curves are
    fitted to about ``sample_rows`` vectors; every row is indexed.  ``widen=False`` returns what the windows find.
    """
    named = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vec"),
                         F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("vec_id").isNotNull() & has_direction("vec"))
    rows = materialize(named, "search-rows")
    parts = [_search(rows.filter(F.size("vec") == n), k, curves, window, sample_rows, widen) for n in lengths_of(rows, "vec")]
    if not parts:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    found = reduce(DataFrame.unionByName, parts)
    return found if len(parts) == 1 else _best(found.drop("rank"), k).select("query_id", "rank", "vec_id", "score")


def in_ranges(on_curves: DataFrame, curves: int, ranges: int) -> DataFrame:
    """Add ``part``: which of about equally full ``ranges`` of its curve a row lies in."""
    if ranges == 1:
        return on_curves.withColumn("part", F.lit(0))
    shares = [i / ranges for i in range(1, ranges)]
    limits = [np.array(on_curves.filter(F.col("curve") == c).approxQuantile("position", shares, 0.25 / ranges)) for c in range(curves)]

    def find(batches):
        for batch in batches:
            part = np.zeros(len(batch), np.int32)
            for curve, limit in enumerate(limits):
                mine = (batch["curve"] == curve).to_numpy()
                part[mine] = np.searchsorted(limit, batch["position"].to_numpy()[mine].astype(np.float64), "right")
            yield batch.assign(part=part)

    return on_curves.mapInPandas(find, "vec_id long, vec array<double>, asks boolean, curve int, position long, part int")


def _search(rows: DataFrame, k: int, curves: int, window: int, sample_rows: int, widen: bool) -> DataFrame:
    """``nearest_neighbours`` among stored rows of equally long vectors."""
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    equal = Window.partitionBy(F.xxhash64("vec"), "vec").orderBy("vec_id")
    stored = (rows.select("vec_id", "vec").distinct().withColumn("_n", F.row_number().over(equal))
              .filter(F.col("_n") <= k + 1).select("vec_id", "vec", F.lit(False).alias("asks")))
    queries = rows.filter("asks").groupBy("vec_id").agg(F.min("vec").alias("vec")).withColumn("asks", F.lit(True))
    fitted = fit_curves(sample_matrix(rows, "vec", sample_rows), curves)

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            ties = (batch["vec_id"].to_numpy() * 2654435761 >> 7) & ((1 << TIE_BITS) - 1)
            for curve, position in enumerate(fitted.positions(unit_rows(matrix(batch["vec"])), ties)):
                yield batch.assign(curve=curve, position=position)

    on_curves = materialize(stored.union(queries.select("vec_id", "vec", "asks"))
                            .mapInPandas(place, "vec_id long, vec array<double>, asks boolean, curve int, position long"), "curve-positions")
    ranges = max(1, math.ceil(rows.count() / RANGE_ROWS))
    placed = in_ranges(on_curves, curves, ranges)

    def in_windows(part: pd.DataFrame) -> pd.DataFrame | None:
        part = part.sort_values(["position", "vec_id"])
        data, asking = part[~part["asks"]], part[part["asks"]]
        if not len(data) or not len(asking):
            return None
        vectors, ids = matrix(data["vec"]), data["vec_id"].to_numpy()
        centre = np.searchsorted(data["position"].to_numpy(), asking["position"].to_numpy())
        wanted, ask_ids = matrix(asking["vec"]), asking["vec_id"].to_numpy()
        return pd.concat([best_of(wanted[i:i + 1], ask_ids[i:i + 1], vectors[max(0, c - window):c + window],
                                  ids[max(0, c - window):c + window], k) for i, c in enumerate(centre)])

    near = materialize(map_tasks(placed.withColumn("task", F.xxhash64("curve", "part")), in_windows, FOUND), "near-windows")
    if not widen:
        return _best(near, k).select("query_id", "rank", "vec_id", "score")
    worst = _best(near, k).groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).otherwise(-2.0).alias("least"))
    first = placed.filter("curve = 0")

    def cone(part: pd.DataFrame) -> pd.DataFrame:
        units = unit_rows(matrix(part["vec"]))
        axis = units.sum(0)
        axis /= max(np.linalg.norm(axis), 1e-300)
        return pd.DataFrame({"part": [part["part"].iat[0]], "axis": [axis], "least": [float((units @ axis).min())]})

    # One cone for every RANGE_ROWS rows.
    cones = map_tasks(first.filter("NOT asks").withColumn("task", F.col("part").cast("long")), cone,
                      "part int, axis array<double>, least double").toPandas()
    axes, angles, parts = matrix(cones["axis"]), np.arccos(np.clip(cones["least"].to_numpy(), -1, 1)), cones["part"].to_numpy()

    def reachable(batches):
        for batch in batches:
            if len(batch):
                apart = np.arccos(np.clip(unit_rows(matrix(batch["vec"])) @ axes.T, -1, 1))
                reach = np.cos(np.maximum(apart - angles, 0)) + 1e-9 >= batch["least"].to_numpy()[:, None]
                yield batch.drop(columns="least").assign(parts=[parts[r].tolist() for r in reach])

    asked = (first.filter("asks").select("vec_id", "vec").join(worst, F.col("vec_id") == F.col("query_id"), "left")
             .select("vec_id", "vec", F.coalesce("least", F.lit(-2.0)).alias("least"))
             .mapInPandas(reachable, "vec_id long, vec array<double>, parts array<int>"))
    blocks = max(1, math.ceil(first.filter("asks").count() / QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    both = (first.filter("NOT asks").select("vec_id", "vec", "asks", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .union(asked.select("vec_id", "vec", F.lit(True), F.explode("parts"), block)))

    def in_range(part: pd.DataFrame) -> pd.DataFrame | None:
        data, asking = part[~part["asks"]], part[part["asks"]]
        if not len(data) or not len(asking):
            return None
        return best_of(matrix(asking["vec"]), asking["vec_id"].to_numpy(), matrix(data["vec"]), data["vec_id"].to_numpy(), k)

    wide = map_tasks(both.withColumn("task", F.xxhash64("part", "block")), in_range, FOUND)
    return _best(near.union(wide), k).select("query_id", "rank", "vec_id", "score")

"""Short codes for vectors: each vector is cut into parts, and each part is named by its nearest codebook entry.

The codebooks are learned with Lloyd's rounds on whole numbers, so reruns agree whatever the partitioning.  A part
whose assigned entry did not move keeps its exact distance and is compared only with entries that moved; a part
whose entry moved is compared with all of them.  Ties go to the lower entry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

SCALE = 1024          # a component x becomes floor(SCALE * x)
LARGEST = 1 << 24     # scaled components beyond this count as this, which keeps squares and sums exact


def _bounds(length: int, parts: int) -> list[int]:
    """Where each part begins and ends; lengths that do not divide evenly differ by one."""
    return [length * i // parts for i in range(parts + 1)]


@dataclass
class Codebooks:
    """Entries of every part (entries x components), and which of them changed in the last round."""
    entries: list[np.ndarray]
    moved: list[np.ndarray]

    def updated(self, sums: pd.DataFrame) -> Codebooks:
        """Each used entry becomes the floor of its parts' mean; the others stay."""
        made = [e.copy() for e in self.entries]
        for part, entry, at, total, count in sums.itertuples(index=False):
            made[part][entry, at] = total // count
        return Codebooks(made, [(new != old).any(1) for new, old in zip(made, self.entries)])

    def text(self) -> str:
        """All components in decimal, by part, entry and position, joined by commas."""
        return ",".join(str(x) for e in self.entries for x in e.ravel().tolist())


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances (points x entries) of whole numbers."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = points.astype(exact), entries.astype(exact)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def assign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray,
           distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and distance of every point, given those before ``moved`` entries changed (entry -1: none yet)."""
    entry, distance = entry.copy(), distance.copy()
    rescan = (entry < 0) | moved[entry]
    if rescan.any():
        every = distances(points[rescan], entries)
        entry[rescan] = every.argmin(1)
        distance[rescan] = every.min(1)
    active, stay = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(stay):
        near = distances(points[stay], entries[active])
        best = near.argmin(1)
        found, least = active[best], near.min(1)
        better = (least < distance[stay]) | ((least == distance[stay]) & (found < entry[stay]))
        entry[stay[better]], distance[stay[better]] = found[better], least[better]
    return entry, distance


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), kind))


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """All rows with their parts' entries and distances under ``books``, stored."""
    shared = rows.sparkSession.sparkContext.broadcast(books)  # entries times vector length, whatever the rows

    def run(batches):
        known = shared.value
        at = np.cumsum([0, *[e.shape[1] for e in known.entries]])
        for batch in batches:
            if not batch.num_rows:
                continue
            whole, entry, distance = (_matrix(batch, c) for c in ("whole", "entry", "distance"))
            made = [assign(whole[:, at[i]:at[i + 1]], known.entries[i], known.moved[i], entry[:, i], distance[:, i])
                    for i in range(len(known.entries))]
            found = [_lists(np.stack([m[0] for m in made], 1), pa.int32()), _lists(np.stack([m[1] for m in made], 1), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("whole"), *found], ["row", "whole", "entry", "distance"])

    return materialize(rows.mapInArrow(run, rows.schema), "vector-parts")


def _sums(rows: DataFrame, books: Codebooks) -> pd.DataFrame:
    """Sum and count per part, entry and component: added up in every task first, then over all."""
    widths = [e.shape[1] for e in books.entries]
    many = len(books.entries[0])

    def run(batches):
        at = np.cumsum([0, *widths])
        sums, counts = [np.zeros((many, w), np.int64) for w in widths], np.zeros((len(widths), many), np.int64)
        for batch in batches:
            if batch.num_rows:
                whole, entry = _matrix(batch, "whole").astype(np.int64), _matrix(batch, "entry")
                for i in range(len(widths)):
                    np.add.at(sums[i], entry[:, i], whole[:, at[i]:at[i + 1]])
                    counts[i] += np.bincount(entry[:, i], minlength=many)
        for i, width in enumerate(widths):
            used = np.flatnonzero(counts[i])
            columns = [np.full(len(used) * width, i), np.repeat(used, width), np.tile(np.arange(width), len(used)),
                       sums[i][used].ravel(), np.repeat(counts[i][used], width)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int32()] * 3 + [pa.int64()] * 2)],
                                             ["part", "entry", "at", "total", "n"])

    return (rows.select("whole", "entry").mapInArrow(run, "part int, entry int, at int, total long, n long")
            .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())


def usable(vector: str) -> Column:
    """True for a vector that is not NULL and holds only finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def compress_vectors(table: DataFrame, vec_id: str, vector: str, parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> list[tuple[DataFrame, Codebooks]]:
    """Codes of all usable vectors, with the codebooks that decode them, for each vector length in ``table``.

    Every returned table has the input's other columns in the struct ``row``, the scaled vector ``whole``, and per part the
    nearest ``entry`` and its squared ``distance``.  Vectors that are NULL or hold NULL or non-finite components are
    left out.  The codebooks start as the parts of the ``entries`` vectors with the smallest ids (rows without an id
    last, ties by the vector; fewer vectors give fewer entries).  An empty table gives an empty list.  Vectors of
    different lengths have codebooks of their own: one run per length.
    """
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    blank = [F.array(*[F.lit(value).cast(kind)] * parts) for value, kind in ((-1, "int"), (0, "long"))]
    rows = materialize(table.filter(usable(vector)).select(
        F.struct(*[F.col(c) for c in table.columns if c != vector]).alias("row"), scaled.alias("whole"),
        blank[0].alias("entry"), blank[1].alias("distance")), "scaled-vectors")
    made = []
    for length in sorted(r[0] for r in rows.select(F.size("whole")).distinct().collect()):
        state, bounds = rows.filter(F.size("whole") == length), _bounds(length, parts)
        first = state.orderBy(F.col(f"row.{vec_id}").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
        start = np.array([r["whole"] for r in first], np.int64).reshape(len(first), length)
        books = Codebooks([start[:, a:b] for a, b in zip(bounds, bounds[1:])], [np.ones(len(first), bool)] * parts)
        for _ in range(rounds):
            state = _assigned(state, books)
            books = books.updated(_sums(state, books))
        made.append((_assigned(state, books), books))
    return made

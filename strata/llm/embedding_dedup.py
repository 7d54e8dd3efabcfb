"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation learns rotations under which the signs of the coordinates keep angles.  The code is cut into parts,
and every vector is filed under each part (multi-index Hamming tables), so near vectors meet in some table.  Rows of one
table entry are then compared by the cosine of their original vectors.

Parts get longer as the table grows, which keeps entries small, and the number of tables follows from how often
near vectors' signs differ in a sample.  So unrelated vectors seldom meet and near ones are not lost.  Signs say little
about vectors near the centre of all; those share an entry of one more table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from strata.llm.grouping import connected_components, in_tiles, join_groups, map_tasks
from strata.llm.vectors import has_direction, lengths_of, matrix, sample_matrix, unit_rows
from strata.operators.materialize import materialize

TILE_ROWS = 1500
ENTRY_ROWS = 256       # different vectors that an entry should hold
MOST_TABLES = 64       # data that would need more gets shorter parts instead
MISSED = 1e-5          # share of pairs at the least cosine that may meet in no table
CENTRAL = 0.6          # nearer to the centre than this many times the longest link, signs are not relied on
PAIRS = 1 << 18        # linked pairs looked at together


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 40, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection (dimensions x bits) for balanced codes of unit vectors.

    With fewer dimensions than bits, further rotations from other starts supply the remaining bits.
    """
    centre = vectors.mean(0)
    moved = vectors - centre
    kept = min(bits, vectors.shape[1])
    _, _, axes = np.linalg.svd(moved, full_matrices=False)
    reduced = moved @ axes[:kept].T
    rng, parts, width = np.random.default_rng(seed), [], 0
    while width < bits:
        turn = np.linalg.qr(rng.standard_normal((reduced.shape[1], reduced.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
            turn = (u @ v).T
        parts.append(axes[:kept].T @ turn)
        width += turn.shape[1]
    return centre, np.hstack(parts)[:, :bits]


def codes(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray, part_bits: int) -> np.ndarray:
    """Binary code of each unit vector, one whole number for the bits of each table."""
    signs = ((vectors - centre) @ projection >= 0).reshape(len(vectors), -1, part_bits)
    return signs @ (1 << np.arange(part_bits, dtype=np.uint32))


def is_central(units: np.ndarray, centre: np.ndarray, least: float, slack: float = 0.0) -> np.ndarray:
    """Whether unit vectors lie so near the centre that a link can turn all their signs."""
    link = math.sqrt(2 - 2 * least)
    return np.linalg.norm(units - centre, axis=1) < (CENTRAL + slack) * link


def table_shape(units: np.ndarray, rows: int, least: float, seed: int = 4) -> tuple[int, int]:
    """Bits of a part, and tables, for ``rows`` vectors like ``units``.

    Every sampled vector gets a made partner at cosine ``least``.  The share of signs in which a pair differs tells how
    likely a part is equal, and so how many tables leave at most the share ``MISSED`` of such pairs apart.
    """
    rng = np.random.default_rng(seed)
    aside = rng.standard_normal(units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    partners = least * units + math.sqrt(max(0.0, 1 - least ** 2)) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    centre, projection = learn_rotation(units, max(128, units.shape[1]))
    differ = (((units - centre) @ projection >= 0) != ((partners - centre) @ projection >= 0)).mean(1)
    differ = differ[~is_central(units, centre, least)]
    if not len(differ):
        return 4, 1
    wanted = min(30, max(4, math.ceil(math.log2(max(rows, 2) / ENTRY_ROWS))))
    for bits in range(wanted, 0, -1):
        apart = 1 - (1 - differ) ** bits
        for tables in range(1, MOST_TABLES + 1):
            if (apart ** tables).mean() <= MISSED:
                return bits, tables
    return 1, MOST_TABLES


def _link_entry(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """Links within one table entry: new ones counted per class, and what ties the classes together.

    A pair that also shares an earlier table's entry was counted there.
    """
    vectors, code = unit_rows(matrix(rows["vec"])), np.stack([np.frombuffer(c, np.uint32) for c in rows["code"]])
    table, tile, label = rows["table"].iat[0], rows["tile"].to_numpy(), rows["label"].to_numpy()
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    pairs = []
    for begin in range(0, len(rows), 512):
        a, b = np.nonzero(vectors[begin:begin + 512] @ vectors.T >= least)
        pairs.append(np.stack([a + begin, b]))
    a, b = np.hstack(pairs)
    linked = (node[a] != node[b]) & (label[a] == label[b])
    if len(np.unique(tile)) > 1:  # each tile is also compared with itself alone
        linked &= tile[a] != tile[b]
    a, b = a[linked], b[linked]
    if not len(a):
        return None
    new = np.concatenate([~(code[a[i:i + PAIRS], :table] == code[b[i:i + PAIRS], :table]).any(1) for i in range(0, len(a), PAIRS)])
    total = np.zeros(len(rows), np.int64)
    np.add.at(total, a[new], copies[b[new]])
    root = np.arange(len(rows))
    while True:  # the smallest row reachable by links
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    hit = np.unique(a)
    return pd.DataFrame({"node": node[hit], "links": total[hit], "towards": node[root[hit]]})


def link_embeddings(table: DataFrame, vec_id: str, vector: str, label: str, least: float = 0.98,
                    sample_rows: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``.

    Vectors of equal, non-NULL labels are linked when their cosine is ``least`` or more.  ``n_links`` counts the
    other rows linked directly; ``component_id`` is the smallest id reachable by links and ``kept`` marks
    the row that has it.  Vectors that are NULL, zero or not finite link with nothing; vectors of different lengths
    have no cosine and are not linked.  Rotations are learned from about ``sample_rows`` vectors per length; every row is indexed.
    """
    named = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vec"), F.col(label).alias("label"))
    usable = F.col("label").isNotNull() & has_direction("vec")
    rows = materialize(named.filter(usable).withColumn("node", F.xxhash64("label", "vec")), "vectors")
    every = named.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for length in lengths_of(rows, "vec"):
        every = every.union(_link(rows.filter(F.size("vec") == length), least, sample_rows))
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _link(rows: DataFrame, least: float, sample_rows: int) -> DataFrame:
    """``vec_id, n_links, component_id`` of stored rows with equally long vectors."""
    sample = sample_matrix(rows, "vec", sample_rows)
    bits, tables = table_shape(sample, rows.count(), least)
    centre, projection = learn_rotation(sample, bits * tables)
    # Equal vectors of a label are one class, so a very common vector is compared once.
    classes = rows.groupBy("node").agg(F.min("label").alias("label"), F.min("vec").alias("vec"), F.count("node").alias("copies"),
                                       F.min("vec_id").alias("least_id"))

    def encode(batches):
        for batch in batches:
            if len(batch):
                units = unit_rows(matrix(batch["vec"]))
                made = codes(units, centre, projection, bits).astype(np.uint32)
                # One link further out, so that a central vector also meets its partners there.
                yield batch.assign(code=[c.tobytes() for c in made], central=is_central(units, centre, least, 1.0).astype(np.int32))

    schema = StructType([*classes.schema.fields, StructField("code", BinaryType()), StructField("central", IntegerType())])
    coded = materialize(classes.mapInPandas(encode, schema), "vector-codes")
    # Only ids go through the tables; vectors join those that share an entry with another.
    entries = coded.select("node", "label", "code", F.explode(F.sequence(F.lit(0), F.lit(tables - 1) + F.col("central"))).alias("table")).select(
        "node", "table", F.xxhash64("label", "table", F.expr("substring(code, 4 * table + 1, 4)")).alias("entry"))
    met = in_tiles(entries, "entry", F.lit(1), F.xxhash64("node"), TILE_ROWS, least=2).drop("entry")
    compared = met.join(coded.drop("least_id"), "node")
    found = materialize(map_tasks(compared, lambda part: _link_entry(part, least), "node long, links long, towards long"),
                        "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("towards").alias("b")))
    grouped = (coded.select("node", "copies", "least_id").join(links, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count(F.lit(1)).alias("_size"))
    named = join_groups(materialize(grouped, "vector-roots"), materialize(ids, "vector-components"), "root", "_size")
    known = materialize(named.select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "copies"),
                        "vector-groups")
    return join_groups(rows.select("vec_id", "node"), known, "node", "copies").select("vec_id", "n_links", "component_id")

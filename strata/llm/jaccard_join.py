"""Documents linked by the Jaccard similarity of their word shingles.

1. Each text becomes its set of hashed shingles; equal sets are one class from then on.
2. Classes that agree on all hashes of one MinHash band meet in that band's bucket.  Bands are so many that
   a pair at the threshold shares none with a probability below ``MISS``.  Buckets with the same members
   count once.
3. Within a bucket, signatures of one byte per MinHash tell which classes are close.  Texts that share a
   common passage only fall apart here; a pair at the threshold does so with a probability below ``MISS``.
4. Close classes, directly or through others, are cut into tiles of bounded weight.  In a tile, rows are
   ordered by set size, and a row meets only the band of sizes that can reach the threshold.  Hashed
   bitmaps bound the overlap from above: every bit set in one bitmap only stands for a shingle that the
   other set lacks.  Pairs that pass are settled by intersecting the sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import (
    connected_components, in_tiles, join_groups, likely_members, map_tasks, paired_tiles, with_columns_from,
)
from strata.operators.materialize import materialize

MISS = 1e-9
BAND_HASHES = 5
SIGNATURE_BYTES = 128
TILE_SHINGLES = 2_000_000  # 16 MB of hashes in a tile
TILE_SIGNATURES = 1024
BLOCK_BYTES = 1 << 19  # text handled at once
_POWER = 0x5851F42D4C957F2D
_powers: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words`` consecutive words are linked from ``percent`` % Jaccard similarity."""
    words: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** BAND_HASHES))

    @property
    def least_equal(self) -> int:
        """Bytes of two signatures that agree at least, but for a chance of ``MISS``, at the threshold."""
        p, fewer = self.percent / 100, 0.0
        for n in range(SIGNATURE_BYTES + 1):
            fewer += math.comb(SIGNATURE_BYTES, n) * p ** n * (1 - p) ** (SIGNATURE_BYTES - n)
            if fewer > MISS:
                return n
        return SIGNATURE_BYTES


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _POWER), ("down", pow(_POWER, -1, 1 << 64))):
            _powers[name] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, BLOCK_BYTES * 2), base, np.uint64)])
    return _powers["up"], _powers["down"]


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z counts as a-z and words are separated by ASCII white space.  A text with fewer than ``words``
    words has one shingle, the whole sequence; a text without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    ends_of_text = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, space, True].astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    up, down = _powers_up_to(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    hashed = _mix((sums[end] - sums[begin]) * down[begin])
    last = np.searchsorted(begin, ends_of_text)
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(words)]
    runs = len(hashed) - words + 1
    if runs > 0:
        joined = sum(hashed[i:i + runs] * f for i, f in enumerate(factors))
        joined = _mix(joined)
    sets, first = [], 0
    for stop in last.tolist():
        if stop - first >= words:
            sets.append(np.unique(joined[first:stop - words + 1]))
        elif stop > first:
            total = sum(int(h) * int(f) for h, f in zip(hashed[first:stop], factors)) + stop - first
            sets.append(_mix(np.array([total % (1 << 64)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        first = stop
    return sets


def _in_blocks(texts: list, words: int):
    """Shingle sets of a batch, a few MB of text at a time."""
    part, size = [], 0
    for i, text in enumerate(texts):
        part.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size > BLOCK_BYTES or i == len(texts) - 1:
            yield shingle_sets(part, words)
            part, size = [], 0


def _signatures(sets: list[np.ndarray], bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every non-empty set, its hashed MinHash bands, and the last byte of its first MinHashes."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values = np.concatenate(sets)
    classes = _mix(np.add.reduceat(_mix(values + np.uint64(0x1234567)), starts) + sizes.astype(np.uint64))
    short = (values >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(5).integers(0, 1 << 32, (bands * BAND_HASHES, 2), np.uint64).astype(np.uint32)
    keys = np.zeros((len(sets), bands), np.uint64)
    signatures = np.zeros((len(sets), SIGNATURE_BYTES), np.uint8)
    for i, (factor, shift) in enumerate(draw):
        lowest = np.minimum.reduceat((short ^ shift) * (factor | np.uint32(1)), starts)
        band = i // BAND_HASHES
        keys[:, band] = _mix(keys[:, band] + lowest + np.uint64(band + 1))
        if i < SIGNATURE_BYTES:
            signatures[:, i] = lowest & np.uint32(255)
    return classes.view(np.int64), keys.view(np.int64), signatures


def sketch(docs: DataFrame, how: Similarity) -> DataFrame:
    """Add ``n_shingles``, ``class``, and once per class and partition ``bands`` and ``signature``, in place of ``_text``."""
    def start():
        seen = set()

        def of_batch(texts: list) -> list:
            counts, classes, bands, signatures = [], [], [], []
            for sets in _in_blocks(texts, how.words):
                full = [s for s in sets if len(s)]
                ids, keys, marks = _signatures(full, how.bands) if full else ((), (), ())
                made = iter(zip(np.asarray(ids).tolist(), keys, marks))
                for s in sets:
                    name, key, mark = next(made) if len(s) else (None, None, None)
                    known = name is None or name in seen
                    counts.append(len(s))
                    classes.append(name)
                    bands.append(None if known else key)
                    signatures.append(None if known else mark.tobytes())
                    seen.add(name)
            return [counts, classes, pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
        return of_batch

    return with_columns_from(docs, "_text", "n_shingles long, class long, bands array<long>, signature binary", start)


def _spread(sizes: np.ndarray, percent: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links ``(row, seed)`` that connect rows, in order of their sizes, as all their links would.

    ``linked(row, near)`` returns those of the rows ``near``, whose sizes can reach the threshold, that ``row``
    links with.  Rows spread from a seed: each reached row meets the rows not reached yet, so groups of
    copies cost about one comparison per row.
    """
    waiting, links = np.arange(len(sizes)), []
    while len(waiting) > 1:
        seed, waiting = waiting[0], waiting[1:]
        reached = [seed]
        while reached and len(waiting):
            row = reached.pop()
            size = sizes[row]
            low, high = np.searchsorted(sizes[waiting], [-(-percent * size // 100), 100 * size // percent + 1])
            found = linked(row, waiting[low:high]) if low < high else ()
            if len(found):
                links += [(i, seed) for i in found]
                reached += found.tolist()
                waiting = waiting[~np.isin(waiting, found)]
    return links


def close_in_tile(classes: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, how: Similarity) -> list[tuple[int, int]]:
    """Links ``(class, class)`` that connect the classes of one tile whose signatures agree often enough."""
    order = np.argsort(sizes, kind="stable")
    classes, signatures, least = classes[order], signatures[order], how.least_equal

    def agreeing(row: int, near: np.ndarray) -> np.ndarray:
        return near[(signatures[near] == signatures[row]).sum(1) >= least]

    return [(int(classes[i]), int(classes[j])) for i, j in _spread(sizes[order], how.percent, agreeing)]


def close_groups(sketches: DataFrame, how: Similarity) -> DataFrame:
    """Groups ``(node, root)`` of classes that are close, directly or through others, within the buckets of bands."""
    known = sketches.filter("bands IS NOT NULL")
    keys = known.select("class", F.explode("bands").alias("band"))
    shared = materialize(keys.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"))
                         .filter("least < most").select("band"), "jaccard-bands")
    sharing = materialize(likely_members(keys, F.col("band"), shared).distinct(), "jaccard-sharing")
    # Copies meet in many buckets with the same members, of which one is enough.
    members = [F.count("class").alias("size"), F.bit_xor(F.xxhash64("class")).alias("_x"),
               F.bit_xor(F.xxhash64("class", F.lit(1))).alias("_y")]
    buckets = materialize(sharing.groupBy("band").agg(*members).filter("size > 1").groupBy("size", "_x", "_y")
                          .agg(F.min("band").alias("band")).select("band", "size"), "jaccard-buckets")
    met = paired_tiles(join_groups(sharing, buckets, "band", "size"), "band",
                       F.ceil(F.col("size") / TILE_SIGNATURES).cast("int"), F.xxhash64("class")).select("task", "class")
    marks = (likely_members(known.select("class", "n_shingles", "signature"), F.col("class"), sharing.select("class"))
             .dropDuplicates(["class"]))

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(len(tile), -1)
        return pd.DataFrame(close_in_tile(tile["class"].to_numpy(), tile["n_shingles"].to_numpy(), signatures, how),
                            columns=["a", "b"])

    return connected_components(map_tasks(met.join(marks, "class"), link, "a long, b long"))


def link_tile(classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the classes of one tile as all their links would: (class, class it hangs on)."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    classes, sets = classes[order], [sets[i] for i in order]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    bits = 1 << min(15, max(6, int(np.median(sizes) * 2).bit_length()))
    bitmaps = np.zeros((len(sets), bits), bool)
    for i, s in enumerate(sets):
        bitmaps[i, (s & np.uint64(bits - 1)).astype(np.int64)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)

    def overlapping(row: int, near: np.ndarray) -> np.ndarray:
        size = sizes[row]
        # 100 * overlap >= percent * union, solved for the overlap
        needed = -(-percent * (size + sizes[near]) // (100 + percent))
        only_row = np.bitwise_count(bitmaps[row] & ~bitmaps[near]).sum(1, dtype=np.int64)
        only_near = np.bitwise_count(bitmaps[near] & ~bitmaps[row]).sum(1, dtype=np.int64)
        near, needed = (x[np.minimum(size - only_row, sizes[near] - only_near) >= needed] for x in (near, needed))
        if not len(near):
            return near
        values = np.concatenate([sets[i] for i in near])
        at = np.minimum(np.searchsorted(sets[row], values), size - 1)
        overlap = np.add.reduceat(sets[row][at] == values, np.r_[0, np.cumsum(sizes[near])[:-1]], dtype=np.int64)
        return near[overlap >= needed]

    return [(int(classes[i]), int(classes[j])) for i, j in _spread(sizes, percent, overlapping)]


def _true_links(texts: DataFrame, sketches: DataFrame, neighbours: DataFrame, how: Similarity) -> DataFrame:
    """Links ``(a, b)`` between classes that really reach the threshold."""
    # One row stands for each class, found again by id and text hash, which copies do not share.
    members = (sketches.filter("bands IS NOT NULL").groupBy("class")
               .agg(F.min(F.struct("doc_id", "_hash")).alias("_row"), F.first("n_shingles").alias("n_shingles"))
               .join(neighbours, F.col("class") == F.col("node")).drop("node"))
    tiled = materialize(in_tiles(members, "root", F.col("n_shingles"), F.xxhash64("class"), TILE_SHINGLES)
                        .select("task", "class", F.col("_row.doc_id").alias("_id"), F.col("_row._hash").alias("_wanted")),
                        "jaccard-tiles")

    def start():
        def of_batch(batch: list) -> list:
            return [pa.array([s.tobytes() for sets in _in_blocks(batch, how.words) for s in sets], pa.binary())]
        return of_batch

    def link(tile: pd.DataFrame) -> pd.DataFrame | None:
        tile = tile.drop_duplicates("class")
        sets = [np.frombuffer(x, np.uint64) for x in tile["shingles"]]
        return pd.DataFrame(link_tile(tile["class"].to_numpy(), sets, how.percent), columns=["a", "b"])

    texts = likely_members(texts, F.col("_hash"), tiled.select("_wanted"))
    rows = texts.join(tiled, (F.col("_hash") == F.col("_wanted")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    shingled = with_columns_from(rows.select("task", "class", "_text"), "_text", "shingles binary", start)
    return map_tasks(shingled, link, "a long, b long")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   how: Similarity = Similarity()) -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, text_hash, n_shingles, group, component_id)`` per row.

    ``group`` is the same for all documents that links connect and NULL for documents without words,
    which link with nothing.  ``component_id`` is the smallest id in the group, for documents without words
    their own.  NULL ids are allowed; a group of NULL ids only has a NULL ``component_id``.
    ``text_hash`` tells rows of the same id apart.  Other columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    sketches = materialize(sketch(texts, how), "jaccard-sketches")
    links = materialize(_true_links(texts, sketches, close_groups(sketches, how), how), "jaccard-links")
    groups = connected_components(links)
    smallest = (sketches.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("_least"))
                .join(groups, F.col("class") == F.col("node"), "left")
                .select("class", "_least", F.coalesce("root", "class").alias("group")))
    ids = smallest.groupBy("group").agg(F.min("_least").alias("_id"))
    named = materialize(smallest.join(ids, "group").select(F.col("class").alias("_class"), "group", "_id"), "jaccard-groups")
    return (sketches.join(named, F.col("class") == F.col("_class"), "left")
            .select("doc_id", F.col("_hash").alias("text_hash"), "n_shingles", "group",
                    F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without near-duplicates.

    Of each group the document with the smallest id stays (NULL ids last), ties by text hash; repeated
    rows of it stay once.  Documents without words all stay.
    """
    found = materialize(similar_groups(docs, how=how), "jaccard-found")
    kept = found.filter("`group` IS NOT NULL").groupBy("group").agg(
        F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("k"))
    chosen = materialize(kept.select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_kept")), "jaccard-kept")
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    first = (hashed.filter(has_words)
             .join(chosen, (F.col("_hash") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
             .dropDuplicates(["_hash", "doc_id"]))
    return first.unionByName(hashed.filter(~has_words)).drop("_hash")

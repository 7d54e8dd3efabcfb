"""SentencePiece encoding and decoding, with a parallel scan for giant documents.

Documents within ``chunk_chars`` are encoded by the library.  A longer one is cut into chunks of that
size, and a token may straddle a cut.  The state at a cut is that token with its overhang.  Each chunk
yields a max-plus transfer matrix between its two cuts: 0 where valid tokens lead from one state to the
other, minus infinity elsewhere (left out of the sparse form used here).  Matrices combine
associatively in blocks, which fixes the state at every cut, and then each chunk is traced back alone.

A token sequence is what BPE merging gives exactly when every two neighbours, merged as a text of
their own, stay those two tokens.  So validity needs neighbouring tokens only.  No token holds a space
after another character, so inside a chunk the words between the first and last word start are
encoded by the library at once, and paths are searched only in the pieces around the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import with_columns_from
from strata.llm.token_count import SPACE, load_model
from strata.operators.materialize import materialize

FAN_IN = 64  # matrices combined by one task
OPEN, CLOSE = "", "end"  # states before the first and after the last character


class Merges:
    """Which tokens may follow each other, and the paths of valid tokens through a piece of text."""

    def __init__(self, model: bytes):
        self.processor = load_model(model)
        ids = [i for i in range(self.processor.get_piece_size())
               if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        self.ids = {self.processor.id_to_piece(i): i for i in ids}
        self.longest = max(map(len, self.ids))
        self.follows: dict[tuple[str, str], bool] = {}

    def encode(self, inner: str) -> list[int]:
        """Ids of ``inner`` as they are within a text: the library's word start and a line break are cut off."""
        return self.processor.encode("\n" + inner)[2:]

    def token_ids(self, token: str) -> list[int]:
        return [self.ids[token]] if token in self.ids else self.encode(token)

    def may_follow(self, left: str, right: str) -> bool:
        if not left or left not in self.ids or right not in self.ids:
            return True  # a character without an entry of its own never merges
        pair = (left, right)
        if pair not in self.follows:
            if len(self.follows) > 500_000:
                self.follows.clear()
            self.follows[pair] = self.encode(left + right) == [self.ids[left], self.ids[right]]
        return self.follows[pair]

    def paths(self, text: str, begin: int, last: str, end: int) -> dict[int, tuple[str, int]]:
        """Valid tokens after ``last`` from position ``begin``: end position -> (token, where it starts).

        Merging is unique, so one valid token at most ends at each position.  The search stops with
        the tokens that reach ``end`` or pass it.
        """
        found = {begin: (last, -1)}
        for at in range(begin, end):
            if at in found:
                before = found[at][0]
                for size in range(1, min(self.longest, len(text) - at) + 1):
                    token = text[at:at + size]
                    if (size == 1 or token in self.ids) and self.may_follow(before, token):
                        found[at + size] = (token, at)
        return found


def _state(token: str, overhang: int) -> str:
    return f"{overhang}:{token}"


def _word_starts(text: str, size: int) -> tuple[int, int]:
    """First and last position after 0 where a word starts (a space after a non-space); -1 without one."""
    first = next((i for i in range(1, size) if text[i] == SPACE and text[i - 1] != SPACE), -1)
    last = next((i for i in range(size - 1, 0, -1) if text[i] == SPACE and text[i - 1] != SPACE), -1)
    return first, last


def _entries(merges: Merges, before: str, text: str, first_chunk: bool) -> list[tuple[str, str, int]]:
    """Possible states at a chunk's left cut: (state, token, overhang); ``before`` is the text left of it."""
    if first_chunk:
        return [(OPEN, "", 0)]
    found = []
    for left in range(1, min(merges.longest, len(before)) + 1):
        for right in range(0, min(merges.longest - left, len(text)) + 1):
            token = before[len(before) - left:] + text[:right]
            if len(token) == 1 or token in merges.ids:
                found.append((_state(token, right), token, right))
    return found


def _walk(merges: Merges, text: str, size: int, token: str, overhang: int, is_last: bool):
    """Paths from one entry state to every exit state: state -> ids of the tokens after the entry's."""
    first, last = _word_starts(text, size)
    middle: list[int] = []
    head: list[int] = []
    start, previous = overhang, token
    if 0 <= first and overhang <= first:
        found = merges.paths(text, overhang, token, first)
        if first not in found:
            return {}
        head = _trace(merges, found, first)
        middle = merges.encode(text[first:last]) if last > first else []
        start, previous = last, ""
    exits = {}
    if start >= size:  # the entry's token reaches past this whole chunk
        return {(CLOSE if is_last else _state(token, start - size)): head}
    found = merges.paths(text, start, previous, size)
    for end in [k for k in found if k >= size]:
        exits[CLOSE if is_last else _state(found[end][0], end - size)] = head + middle + _trace(merges, found, end)
    return exits


def _trace(merges: Merges, found: dict[int, tuple[str, int]], end: int) -> list[int]:
    tokens = []
    while found[end][1] >= 0:
        token, end = found[end]
        tokens.append(token)
    return [i for token in reversed(tokens) for i in merges.token_ids(token)]


def _combine(left: set[tuple[str, str]], right: set[tuple[str, str]]) -> set[tuple[str, str]]:
    """Max-plus product of two sparse matrices whose entries are all 0."""
    onward: dict[str, list[str]] = {}
    for a, b in right:
        onward.setdefault(a, []).append(b)
    return {(a, c) for a, b in left for c in onward.get(b, ())}


def _pairs(cell) -> set[tuple[str, str]]:
    return {(p["a"], p["b"]) for p in cell}


MATRIX = "array<struct<a:string,b:string>>"


def _cut_states(matrices: DataFrame) -> DataFrame:
    """``(text_key, part, enter, leave)``: the states at both cuts of every part.

    ``matrices`` has ``text_key, part, matrix``.  Blocks of parts are combined level by level until one is
    left per text; then states are handed down again.
    """
    block = F.floor(F.col("part") / FAN_IN).cast("int")

    def up(group: pd.DataFrame) -> pd.DataFrame:
        parts = [_pairs(m) for m in group.sort_values("part")["matrix"]]
        total = parts[0]
        for matrix in parts[1:]:
            total = _combine(total, matrix)
        return pd.DataFrame({"text_key": [group["text_key"].iat[0]], "part": [int(group["part"].min()) // FAN_IN],
                             "matrix": [[{"a": a, "b": b} for a, b in total]]})

    def down(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        parts = [_pairs(m) for m in group["matrix"]]
        leave = group["leave"].iat[0]
        wanted = [{leave}]
        for matrix in reversed(parts):
            wanted.append({a for a, b in matrix if b in wanted[-1]})
        wanted.reverse()
        state, enter, exits = group["enter"].iat[0], [], []
        for matrix, ends in zip(parts, wanted[1:]):
            enter.append(state)
            state = next(b for a, b in sorted(matrix) if a == state and b in ends)
            exits.append(state)
        return pd.DataFrame({"text_key": group["text_key"], "part": group["part"], "enter": enter, "leave": exits})

    if (matrices.agg(F.max("part")).first()[0] or 0) == 0:
        return matrices.select("text_key", "part", F.lit(OPEN).alias("enter"), F.lit(CLOSE).alias("leave"))
    combined = materialize(matrices.groupBy("text_key", block.alias("_block"))
                           .applyInPandas(up, f"text_key string, part int, matrix {MATRIX}"), "token-matrices")
    above = _cut_states(combined).select("text_key", F.col("part").alias("_block"), "enter", "leave")
    return (matrices.withColumn("_block", block).join(above, ["text_key", "_block"]).groupBy("text_key", "_block")
            .applyInPandas(down, "text_key string, part int, enter string, leave string"))


def _encode_giants(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``(text_key, token_ids)`` of distinct long texts given as ``(text_key, text)``."""
    width = max(map(len, map(load_model(model).id_to_piece, range(load_model(model).get_piece_size()))))
    inner = texts.select("text_key", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("_all"))
    parts = F.sequence(F.lit(0), F.floor((F.length("_all") - 1) / chunk_chars).cast("int"))
    begin = F.col("part") * chunk_chars
    chunks = materialize(
        inner.select("text_key", "_all", F.explode(parts).alias("part")).select(
            "text_key", "part", F.substring("_all", F.greatest(begin - width, F.lit(0)) + 1, F.least(begin, F.lit(width))).alias("before"),
            F.substring("_all", begin + 1, F.lit(chunk_chars + width)).alias("body"),
            (begin + chunk_chars >= F.length("_all")).alias("is_last")), "giant-chunks")

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = Merges(model)
        for batch in batches:
            found = []
            for row in batch.itertuples():
                size = min(chunk_chars, len(row.body))
                found.append([{"a": state, "b": b} for state, token, over in
                              _entries(merges, row.before, row.body, row.part == 0)
                              for b in _walk(merges, row.body, size, token, over, row.is_last)])
            yield pd.DataFrame({"text_key": batch["text_key"], "part": batch["part"], "matrix": found})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = Merges(model)
        for batch in batches:
            ids = []
            for row in batch.itertuples():
                over, _, token = row.enter.partition(":")
                ids.append(_walk(merges, row.body, min(chunk_chars, len(row.body)), token, int(over or 0),
                                 row.is_last)[row.leave])
            yield pd.DataFrame({"text_key": batch["text_key"], "part": batch["part"], "ids": ids})

    steps = materialize(chunks.mapInPandas(matrices, f"text_key string, part int, matrix {MATRIX}"), "token-matrices")
    traced = (chunks.join(_cut_states(steps), ["text_key", "part"])
              .mapInPandas(trace, "text_key string, part int, ids array<int>"))
    return traced.groupBy("text_key").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("_ids"))


def encode(docs: DataFrame, text: str, model: bytes, chunk_chars: int = 1 << 16) -> DataFrame:
    """Replace ``text`` by ``token_ids``, the SentencePiece library's ids without begin or end tokens.

    NULL and empty texts get an empty array.  Texts longer than ``chunk_chars`` code points go through
    the parallel scan, once per distinct text.  Other columns pass through.
    """
    def start():
        processor = load_model(model)

        def of_batch(texts: list) -> list:
            return [processor.encode([t or "" for t in texts], num_threads=1)]

        return of_batch

    giant = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = with_columns_from(docs.filter(~giant), text, "token_ids array<int>", start)
    long = materialize(docs.filter(giant).withColumn("_key", F.sha2(text, 256)), "giant-texts")
    distinct = long.groupBy(F.col("_key").alias("text_key")).agg(F.min(text).alias("text"))
    ids = _encode_giants(distinct, model, chunk_chars)
    joined = long.drop(text, "token_ids").join(ids, F.col("_key") == F.col("text_key"))
    return short.unionByName(joined.withColumn("token_ids", F.col("_ids")).drop("_key", "text_key", "_ids"))


def decode(docs: DataFrame, ids: str, model: bytes, name: str = "text") -> DataFrame:
    """Replace the token ids in ``ids`` by the text they stand for, in column ``name``.

    NULL and empty arrays give an empty text.  Decoding gives back the encoded text, except that the
    model's space character U+2581 comes back as a space.
    """
    def start():
        processor = load_model(model)

        def of_batch(rows: list) -> list:
            return [pa.array(processor.decode([r or [] for r in rows], num_threads=1), pa.string())]

        return of_batch

    return with_columns_from(docs, ids, f"{name} string", start)

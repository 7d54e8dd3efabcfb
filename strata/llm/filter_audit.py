"""How document filters interact: what each removes in every order in which they can run.

One pass of a table-driven transducer over a text's UTF-8 bytes counts words, capitals, code points and symbols.
The word spans that it emits go into a hash table, which compares their bytes and so counts different words.
The filters' verdicts are then summed up per part of the corpus and per set of failed filters.  Every
order's figures follow from those sums, so the documents are read once, however many orders there are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEPARATORS, SYMBOLS = b" \t\n\v\f\r", b"#$%&*|"
BEGINS, ENDS, POINT, CAPITAL, SYMBOL = (1 << i for i in range(5))  # what the transducer emits, as bits
PIECE = 1 << 20           # bytes that pass the transducer at once
TABLE_BYTES = 1 << 25     # a longer text fills the table of words in several turns, each with its share of them
MEASURES = "n_words long, n_distinct long, n_capitals long, n_points long, n_symbols long"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1: inside a word), and what is emitted for each state and byte."""
    byte = np.arange(256)
    inside = (~np.isin(byte, list(SEPARATORS))).astype(np.uint8)
    always = (np.where(byte & 0xC0 != 0x80, POINT, 0) | np.where((byte >= ord("A")) & (byte <= ord("Z")), CAPITAL, 0)
              | np.where(np.isin(byte, list(SYMBOLS)), SYMBOL, 0))
    outside_word, inside_word = always | np.where(inside == 1, BEGINS, 0), always | np.where(inside == 0, ENDS, 0)
    return inside, np.stack([outside_word, inside_word]).astype(np.uint8).ravel()


NEXT_STATE, EMITTED = _tables()


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals A to Z, code points and symbols of one UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    totals, distinct = np.zeros(32, np.int64), 0
    turns = 1 + len(text) // TABLE_BYTES
    for turn in range(turns):
        table, state, opened = set(), 0, 0
        for at in range(0, len(data), PIECE):
            piece = data[at:at + PIECE]
            after = NEXT_STATE[piece]
            before = np.empty_like(after, np.uint16)
            before[0], before[1:] = state, after[:-1]
            emitted = EMITTED[before * 256 + piece]
            if turn == 0:
                totals += np.bincount(emitted, minlength=32)
            begins, ends = np.flatnonzero(emitted & BEGINS) + at, np.flatnonzero(emitted & ENDS) + at
            if state:
                begins = np.r_[opened, begins]
            state = int(after[-1])
            if state:
                opened, begins = begins[-1], begins[:-1]
            words = (text[b:e] for b, e in zip(begins.tolist(), ends.tolist()))
            table.update(words if turns == 1 else (w for w in words if hash(w) % turns == turn))
        if state and hash(text[opened:]) % turns == turn:
            table.add(text[opened:])
        distinct += len(table)
    words, capitals, points, symbols = (int(totals[np.arange(32) & bit > 0].sum()) for bit in (BEGINS, CAPITAL, POINT, SYMBOL))
    return words, distinct, capitals, points, symbols


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by the struct ``measures`` (see ``MEASURES``); NULL counts as an empty text."""
    kept = [f for f in docs.schema.fields if f.name != text]
    made = StructType.fromDDL(f"measures struct<{MEASURES.replace(' long', ':long')}>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(f.name, pa.int64()) for f in made["measures"].dataType.fields])
        for batch in batches:
            found = [measure(value.as_py() or b"") for value in batch.column(text).cast(pa.binary())]
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(kind))]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept]
                                             + [pa.StructArray.from_arrays(columns, fields=list(kind))],
                                             [f.name for f in kept] + ["measures"])

    return docs.mapInArrow(run, StructType([*kept, *made.fields]))


def count_repeats(docs: DataFrame, doc_id: str, content: str, profile: list[str], repeated: str) -> DataFrame:
    """Number of documents (``docs``) per combination of ``profile``, split by whether an earlier one has the same ``content``.

    Adds the boolean ``repeated`` to the profile.  Earlier means a smaller ``doc_id``; rows without an id come last, and of
    rows with the same id and content one counts as the first.  Only the first of each content is looked up and the
    others follow by subtraction, so a content with very many copies is never gathered in one place.
    """
    firsts = (docs.groupBy(content).agg(F.min(F.struct(F.col(doc_id).isNull(), doc_id, *profile)).alias("_first"))
              .select(*[F.col(f"_first.{c}").alias(c) for c in profile]))
    counted = (docs.groupBy(*profile).agg(F.count(F.lit(1)).alias("every"), F.lit(0).cast("long").alias("first"))
               .union(firsts.groupBy(*profile).agg(F.lit(0).cast("long"), F.count(F.lit(1))))
               .groupBy(*profile).agg(F.sum("every").alias("every"), F.sum("first").alias("first")))
    return (counted.select(*profile, F.posexplode(F.array("first", F.col("every") - F.col("first"))).alias("_again", "docs"))
            .select(*profile, (F.col("_again") == 1).alias(repeated), "docs").filter("docs > 0"))


def audit_orders(counts: DataFrame, part: str, filters: dict[str, Column], tallies: dict[str, Column]) -> DataFrame:
    """One row per ``part``, order of the ``filters`` and step, from ``counts`` of documents (column ``docs``).

    ``filters`` maps a letter to the condition under which a document fails, and ``tallies`` a name to a condition on
    removed documents.  Gives ``filter_order``, ``step`` (from 1) and the numbers of documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other filter),
    one column per tally (removed here and meeting it), and ``shapley``, what the step's filter removes summed over all
    orders.  Conditions that are NULL count as not met.  The number of orders is the factorial of the number of filters.
    """
    letters, size = list(filters), len(filters)
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    amounts = [F.sum("docs").alias("docs"), *[F.sum(F.when(c, F.col("docs")).otherwise(0)).alias(n) for n, c in tallies.items()]]
    # Per part one row with the sums of every set of failed filters that occurs: at most 2 ** filters.
    per_part = (counts.groupBy(part, failed.alias("failed")).agg(*amounts)
                .groupBy(part).agg(F.collect_list(F.struct("failed", "docs", *tallies)).alias("_sets")))
    steps = [{"filter_order": "".join(letters[i] for i in order), "step": step + 1, "before": sum(1 << i for i in order[:step]),
              "own": 1 << order[step]} for order in permutations(range(size)) for step in range(size)]
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")

    def total(name: str, met, share=lambda s: F.lit(1)) -> Column:
        """Documents of the failed sets that meet ``met``, times ``share`` of the set."""
        return F.aggregate(F.filter("_sets", lambda x: met(x["failed"])), F.lit(0).cast("long"),
                           lambda so_far, x: so_far + x[name] * share(x["failed"]))

    before, own = F.col("_step.before"), F.col("_step.own")
    here = lambda s: (s.bitwiseAND(before) == 0) & (s.bitwiseAND(own) != 0)
    orders = F.lit(math.factorial(size))  # in equally many of them each filter that a document fails comes first
    return per_part.withColumn("_step", F.explode(plan)).select(
        part, "_step.filter_order", "_step.step",
        total("docs", lambda s: s.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total("docs", here).alias("removed"),
        total("docs", lambda s: (s.bitwiseAND(before) != 0) & (s.bitwiseAND(own) != 0)).alias("redundant"),
        total("docs", lambda s: s == own).alias("unique_fails"),
        *[total(name, here).alias(name) for name in tallies],
        total("docs", lambda s: s.bitwiseAND(own) != 0,
              lambda s: (orders / F.greatest(F.bit_count(s), F.lit(1))).cast("long")).alias("shapley"))

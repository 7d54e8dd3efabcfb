"""Rules for the quality of documents, from the text itself and from lines that many documents of a host share.

Menus, notices and footers stand on many pages of one host.  A line is normalised and hashed, the different texts that
hold it are counted per host, and lines over the limit are taken out.  A document that loses too much is rejected.
Everything is a Spark expression, join or aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import join_groups, likely_members
from strata.operators.materialize import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Limits:
    """When a document fails.  All shares are of its words."""
    min_words: int = 50             # fewer words fail
    max_repeat_share: float = 0.5   # more words in repeated windows fail
    window: int = 3                 # words of such a window
    max_line_texts: int = 20        # a line in more different texts of one host is taken out
    min_left_share: float = 0.5     # a document that keeps less than this is depleted


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: what stands between spaces, tabs and line ends."""
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " ", -1), lambda w: w != "")


def repeated_words(words: Column, window: int) -> Column:
    """Number of words in windows of ``window`` words that occur at least twice in the text, all occurrences included.

    Windows are sorted together with their places, so equal ones stand side by side.
    """
    at = lambda i, shift: F.get(words, i + shift)
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.struct(
        F.concat_ws(" ", *[at(i, k) for k in range(window)]).alias("text"), i.alias("place")))

    def places(found: Column) -> Column:
        same = lambda x, i: F.coalesce(x["text"] == F.get(found, i)["text"], F.lit(False))
        return F.array_sort(F.transform(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))

    def covered(place: Column) -> Column:
        """Windows that overlap share words: each adds those up to the next one."""
        gaps = F.transform(place, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(place, i + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(words) > window, with_value(F.sort_array(windows), lambda found: with_value(places(found), covered))).otherwise(0)


def normal_line(line: Column) -> Column:
    """A line in lower case, with every number as 0 and every run of spaces as one space."""
    return F.lower(F.array_join(words_of(F.regexp_replace(line, "[0-9]+", "0")), " "))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose normalised form has one of ``hashes`` (NULL: none)."""
    kept = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(hashes, F.xxhash64(normal_line(line))))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(kept, "\n"))


def measure_text(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Add the struct ``base``: figures of each text, with NULL as an empty one, and its lines' hashes and sizes."""
    filled = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(filled, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)

    def figures(words: Column, rows: Column) -> Column:
        normal = F.transform(rows, normal_line)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(filled, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            repeated_words(words, window).cast("long").alias("n_repeat_words"),
            F.transform(normal, lambda line: F.struct(
                F.xxhash64(line).alias("line"),
                (F.length(line) - F.length(F.translate(line, " ", "")) + 1).alias("words"))).alias("lines"))

    return docs.withColumn("base", with_value(words_of(filled), lambda words: with_value(lines, lambda rows: figures(words, rows))))


def shared_lines(measured: DataFrame, most: int) -> DataFrame:
    """Per row, the hashes of its lines that more than ``most`` different texts of its host hold, and their words.

    ``measured`` is a stored table of ``row``, ``host``, ``copy_of`` (equal for equal texts) and ``lines``.  Copies of a
    text count once, so that a text is no notice only because it was stored often.
    """
    lines = measured.select("row", "copy_of", "host", F.explode("lines").alias("l")).select(
        "row", "copy_of", "l.*", F.xxhash64("host", F.col("l.line")).alias("host_line"))
    counted = lines.groupBy("host_line").agg(F.countDistinct("copy_of").alias("texts"), F.count(F.lit(1)).alias("size"))
    common = materialize(counted.filter(F.col("texts") > most).select("host_line", "size"), "shared-lines")
    likely = likely_members(lines.drop("copy_of"), F.col("host_line"), common.select("host_line"))
    return (join_groups(likely, common, "host_line", "size").groupBy("row")
            .agg(F.collect_set("line").alias("shared"), F.sum("words").alias("shared_words")))


def judge_quality(docs: DataFrame, text: str = "text", host: str = "source", limits: Limits = Limits(),
                  drop_text: bool = True) -> DataFrame:
    """The input's columns in the struct ``doc`` and, beside it, each document's figures and verdict.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the text.  ``base_failed``
    marks too few words or too many in repeated windows.  ``shared_words`` counts the words on lines that too many
    texts of the host hold; ``kept`` is true for a document that passes the base rules and is not depleted by
    their loss.  With ``drop_text`` the text is left out of ``doc``, else it comes back in ``clean_text`` without those lines.

    A NULL text counts as empty and fails.  Documents without a host form one host together.  Lines are compared in
    lower case, with every number as 0 and every run of spaces as one space.  Each row is judged by itself, whatever its id.
    """
    kept = [c for c in docs.columns if not (drop_text and c == text)]
    named = docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("text"), F.col(host).alias("host"))
    base = measure_text(named, "text", limits.window).select(
        "doc", "host", F.xxhash64("text").alias("copy_of"), "base.*", F.monotonically_increasing_id().alias("row"))
    measured = materialize(base, "text-figures")
    shared = shared_lines(measured, limits.max_line_texts).withColumnRenamed("row", "_row")
    judged = (measured.join(shared, F.col("row") == F.col("_row"), "left")
              .withColumn("shared_words", F.coalesce("shared_words", F.lit(0)).cast("long"))
              .withColumn("base_failed", (F.col("n_words") < limits.min_words)
                          | (F.col("n_repeat_words") > limits.max_repeat_share * F.col("n_words"))))
    left = F.col("n_words") - F.col("shared_words")
    judged = judged.withColumn("kept", ~F.col("base_failed") & (left >= limits.min_left_share * F.col("n_words")))
    if not drop_text:
        judged = judged.withColumn("clean_text", without_lines(F.col(f"doc.{text}"), F.col("shared")))
    return judged.drop("row", "_row", "host", "copy_of", "lines", "shared")

"""URL rules matched through host-suffix and path-prefix expressions.

Each distinct URL is expanded into the expressions that a rule could equal: every suffix of its
host joined with every prefix of its path, in the shapes that the rule list really has.  Expressions
meet rules on a short hash prefix, the full digest confirms the match, and the longest rule wins.
Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_HASH = 8  # hex digits: 32 bits


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(urls: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains when
    the URL's path starts with the rule's path.  The longest rule wins; of equally long ones the
    longer host, then ``block``.  Rows without a fitting rule get a NULL ``rule`` and ``default``.
    NULL and malformed URLs have an empty host and path and fit no rule.  Existing columns named
    like the added ones are replaced.
    """
    host, path = url_parts(F.col(url))
    parsed = urls.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    listed = rules.filter("host <> ''").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("_host_length"), "verdict",
        F.size(F.split("host", r"\.")).alias("_labels"), F.length("path").alias("_prefix"))
    # The distinct shapes are few: label counts of host names times path lengths.
    shapes = [(r["_labels"], r["_prefix"]) for r in listed.select("_labels", "_prefix").distinct().collect()]
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    longest = max(prefix for _, prefix in shapes)
    # A very common host is expanded and joined once, not once per row.
    distinct = parsed.select("host", F.substring("path", 1, longest).alias("_lead")).filter("host <> ''").distinct()
    labels = F.size(F.split("host", r"\."))
    expressions = F.array(*[
        F.when((labels >= n) & (F.length("_lead") >= prefix),
               F.concat(F.substring_index("host", ".", -n), F.substring("_lead", 1, prefix)))
        for n, prefix in shapes])
    asked = (distinct.withColumn("_expression", F.explode(F.array_compact(expressions)))
             .withColumn("_digest", F.sha2("_expression", 256)).drop("_expression")
             .withColumn("_short", F.substring("_digest", 1, SHORT_HASH)))
    known = (listed.drop("_labels", "_prefix").withColumn("_full", F.sha2("rule", 256))
             .withColumn("_short", F.substring("_full", 1, SHORT_HASH)))
    rank = F.struct(F.length("rule"), "_host_length", (F.col("verdict") == "block").cast("int"))
    best = (asked.join(known, "_short").filter("_digest = _full").groupBy("host", "_lead")
            .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("_best"))
            .select(F.col("host").alias("_h"), F.col("_lead").alias("_l"), "_best"))
    joined = parsed.join(best, (F.col("host") == F.col("_h"))
                         & (F.substring("path", 1, longest) == F.col("_l")), "left")
    return joined.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
                              ).drop("_h", "_l", "_best")

"""Left lookups that survive hot keys and NULL keys.

A fact joined to a dimension shuffles both on the join key.  A key that holds
a large share of the fact (a house account, a best-selling product) or a
NULL key (all NULLs hash alike) would land in one task.  ``skew_safe_join``
salts those rows over a number of buckets proportional to their share of
the rows, and replicates the matching dimension rows of each hot key into
every one of its buckets, so each fact row still meets every matching
dimension row exactly once.  NULL keys are spread without a partner, since
they can never match.  A dimension within the broadcast threshold is
broadcast by its key alone: no row moves then, so none needs a salt, and the
table in memory stays small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class HotKeys:
    """Keys holding a large share of a table's rows, with their estimated shares."""
    shares: dict = field(default_factory=dict)
    null_share: float = 0.0

    def __bool__(self) -> bool:
        return bool(self.shares) or self.null_share > 0


# Sampled rows per key share: a key just at the share is then seen about this often.
HITS_AT_SHARE = 100
HOT_PARTITIONS = 4  # a key is hot from this many shuffle partitions' part of the rows


def hot_keys_of(df: DataFrame, keys: list[Column], share: float | None = None,
                sample_fraction: float | None = None, min_hits: int = 20, seed: int = 17) -> list[HotKeys]:
    """For each of ``keys``, the values holding at least ``share`` of the rows, from one sampled pass.

    ``share`` defaults to the part of the rows that ``HOT_PARTITIONS`` shuffle partitions hold (1% at most), so no
    value that would hold up a large cluster is overlooked.  At most ``1 / share`` values per key
    qualify, which bounds what reaches the driver.  A miss only costs balance, never correctness.
    """
    rows = df.count()
    if share is None:
        share = min(0.01, HOT_PARTITIONS / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if sample_fraction is None:
        sample_fraction = min(1.0, HITS_AT_SHARE / share / max(rows, 1))
    total = max(rows * sample_fraction, 1.0)
    picked = df.sample(False, sample_fraction, seed).select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    found = [HotKeys() for _ in keys]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_k{i}").cast("string").alias("k"))
                                 for i in range(len(keys))]))
    counted = picked.select(values.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    for row in counted.filter(F.col("n") >= max(share * total, min_hits)).collect():
        at, value = row["v"]["i"], row["v"]["k"]
        if value is None:
            found[at].null_share = min(1.0, row["n"] / total)
        else:
            whole = isinstance(picked.schema[at].dataType, T.IntegralType)
            found[at].shares[int(value) if whole else value] = row["n"] / total
    return found


def hot_keys(df: DataFrame, key: Column, **options) -> HotKeys:
    """Values of one ``key`` that hold a large share of the rows; options as in ``hot_keys_of``."""
    return hot_keys_of(df, [key], **options)[0]


def _buckets(share: float, partitions: int) -> int:
    """Salt buckets for a key: enough that its rows spread like the others'."""
    return max(2, min(partitions, math.ceil(share * partitions * 2)))


def will_broadcast(df: DataFrame) -> bool:
    """True when the planner's size estimate of ``df`` is within the session's broadcast threshold."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


JOIN_KEY, JOIN_SALT = "_join_key_l", "_join_salt_l"


def skew_safe_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                   how: str = "left", condition=None, hot: HotKeys | None = None,
                   partitions: int | None = None, seed: int = 29, keep_salt: bool = False) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``left_key = right_key`` (plus ``condition``).

    ``condition(lcol, rcol)`` may add non-equi predicates (for example a
    validity range); ``lcol(name)`` and ``rcol(name)`` address the columns of
    the left and right input.  ``hot`` defaults to a sampled estimate; pass
    ``HotKeys()`` to salt only NULL keys.  The output holds the columns of
    both inputs; their names must not clash.

    ``keep_salt=True`` keeps the left side's join key and salt columns.  A
    following join on the same key with ``hot=HotKeys()`` then reuses them,
    so the joined rows, already partitioned by that key and salt, are not
    shuffled again.
    """
    spark = left.sparkSession
    if hot is None:
        hot = hot_keys(left, left_key)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lk, rk = JOIN_KEY, "_join_key_r"
    ls, rs = JOIN_SALT, "_join_salt_r"
    reuse = lk in left.columns and ls in left.columns and not hot
    r = right.withColumn(rk, right_key).filter(F.col(rk).isNotNull())
    # The right side's salt must not be a foldable literal: the optimizer would
    # turn "salt = 0" into a filter and partition by the key alone, sending
    # every NULL key to one task.
    unsalted = F.explode(F.array(F.lit(0)))
    if reuse:
        r = r.withColumn(rs, unsalted)
        return _join(left, r, left.columns, right.columns, lk, rk, ls, rs, how, condition, keep_salt)
    l = left.withColumn(lk, left_key)
    if how == "left" and not keep_salt and will_broadcast(r):
        return _join(l, F.broadcast(r), left.columns, right.columns, lk, rk, None, None, how, condition, keep_salt)
    null_buckets = _buckets(max(hot.null_share, 1.0 / p), p)
    spread = F.when(F.col(lk).isNull(), F.lit(null_buckets))
    if hot.shares and not will_broadcast(r):  # a broadcast table meets hot keys where they are
        # Few rows (at most 1 / share), joined on both sides: the plan stays as small as without hot keys.
        kind = T.StructType([T.StructField("_hot_key", l.schema[lk].dataType), T.StructField("_buckets", T.IntegerType())])
        table = F.broadcast(spark.createDataFrame([(k, _buckets(s, p)) for k, s in hot.shares.items()], kind))
        l = l.join(table, F.col(lk) == F.col("_hot_key"), "left")
        spread = spread.otherwise(F.col("_buckets"))
        r = (r.join(table, F.col(rk) == F.col("_hot_key"), "left")
             .withColumn(rs, F.explode(F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1))))
    else:
        r = r.withColumn(rs, unsalted)
    # A hash of the row's own columns: a stage that runs again salts every row alike.
    salt = F.pmod(F.xxhash64(F.lit(seed), *left.columns), spread).cast("int")
    l = l.withColumn(ls, F.coalesce(salt, F.lit(0)))
    return _join(l, r, left.columns, right.columns, lk, rk, ls, rs, how, condition, keep_salt)


def _join(l, r, left_cols, right_cols, lk, rk, ls, rs, how, condition, keep_salt):
    la, ra = l.alias("_l"), r.alias("_r")
    cond = F.col(f"_l.{lk}") == F.col(f"_r.{rk}")
    if ls:
        cond = cond & (F.col(f"_l.{ls}") == F.col(f"_r.{rs}"))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"_l.{c}"), lambda c: F.col(f"_r.{c}"))
    joined = la.join(ra, cond, how)
    left_keep = [c for c in left_cols if c not in (lk, ls)]
    keep = [F.col(f"_l.{c}") for c in left_keep] + [F.col(f"_r.{c}") for c in right_cols]
    if keep_salt:
        keep += [F.col(f"_l.{lk}"), F.col(f"_l.{ls}")]
    return joined.select(*keep)

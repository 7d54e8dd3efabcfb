"""Table operators on small made-up tables, checked against brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import (
    HotKeys, derive_end_dates, keep_latest, skew_safe_join, top_k_with_ties, with_dense_key, with_ntile,
)



def test_keep_latest_prefers_newest_then_tie_break(spark):
    rows = [(1, dt.date(2020, 1, 1), "b"), (1, dt.date(2020, 2, 1), "z"), (1, None, "a"),
            (2, dt.date(2020, 1, 1), "b"), (2, dt.date(2020, 1, 1), "a"), (3, None, None), (3, None, "c")]
    df = spark.createDataFrame(rows, "id int, d date, name string").repartition(3)
    out = keep_latest(df, ["id"], [F.col("d").desc_nulls_last(), F.col("name").asc_nulls_first()])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, dt.date(2020, 2, 1), "z"), (2, dt.date(2020, 1, 1), "a"), (3, None, None)]


def test_end_dates_from_next_start(spark):
    rows = [("K", dt.datetime(2019, 1, 1), 1), ("K", dt.datetime(2020, 3, 1), 2),
            ("K", dt.datetime(2021, 1, 1), 3), (None, dt.datetime(2020, 1, 1), 4), (None, None, 5)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    out = derive_end_dates(df, "k", [F.col("s").asc_nulls_first(), F.col("id")], F.col("s").cast("date"), "e")
    ends = {r["id"]: r["e"] for r in out.collect()}
    assert ends == {1: dt.date(2020, 2, 29), 2: dt.date(2020, 12, 31), 3: None, 5: dt.date(2019, 12, 31), 4: None}


def test_dense_key_equals_global_row_number(spark):
    random.seed(3)
    # Made-up rows with NULLs, ties on the first column and exact repeats.
    rows = [(random.choice([None, 1, 2, 2, 3, 5, 8]), random.choice([None, "a", "b", "é", "Z"]),
             random.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "x int, y string, z int").repartition(7)
    order = [F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first(), F.col("z").asc_nulls_first()]
    got = sorted((r["k"], r["x"], r["y"], r["z"]) for r in with_dense_key(df, "k", order, partitions=5).collect())
    expected = sorted((r["k"], r["x"], r["y"], r["z"]) for r in
                      df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect())
    assert [k for k, *_ in got] == list(range(1, 501))
    assert got == expected


def test_ntile_matches_spark_ntile(spark):
    df = spark.createDataFrame([(i, (i * 7) % 13) for i in range(1, 48)], "id int, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r["id"]: r["g"] for r in with_ntile(df, "g", order, 5).collect()}
    want = {r["id"]: r["g"] for r in df.withColumn("g", F.ntile(5).over(Window.orderBy(*order))).collect()}
    assert got == want


def test_top_k_keeps_ties_at_the_boundary(spark):
    values = [100, 90, 90, 80, 70, 70, 70, 60]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    top = {r["id"]: r["rank"] for r in top_k_with_ties(df, "v", 4, "rank").collect()}
    assert top == {0: 1, 1: 2, 2: 2, 3: 4}
    top5 = top_k_with_ties(df, "v", 5, "rank").collect()
    assert sorted(r["id"] for r in top5) == [0, 1, 2, 3, 4, 5, 6]
    bottom = {r["id"]: r["rank"] for r in top_k_with_ties(df, "v", 1, "rank", descending=False).collect()}
    assert bottom == {7: 1}


def test_salted_join_equals_plain_join(spark):
    random.seed(5)
    # Made-up fact rows: one hot key holding a third of the rows, NULL keys and unknown keys.
    fact = [(i, "HOT" if i % 3 == 0 else random.choice([None, "a", "b", "c", "zz"])) for i in range(900)]
    dim = [("HOT", 1), ("hot ", 2), ("a", 3), ("b", 4), ("b", 5), (None, 6)]
    f = spark.createDataFrame(fact, "id int, k string")
    d = spark.createDataFrame(dim, "dk string, v int")
    key = lambda c: F.upper(F.rtrim(c))
    got = skew_safe_join(f, d, key(F.col("k")), key(F.col("dk")), hot=HotKeys({"HOT": 0.34}, 0.2), partitions=8)
    plain = f.join(d, key(F.col("k")) == key(F.col("dk")), "left")
    as_rows = lambda df: sorted((r["id"], r["k"], r["dk"], r["v"]) for r in df.collect())
    assert as_rows(got) == as_rows(plain)
    detected = skew_safe_join(f, d, key(F.col("k")), key(F.col("dk")))
    assert as_rows(detected) == as_rows(plain)


def test_dense_rank_within_groups_matches_window(spark):
    from strata.plans.reports import dense_rank_within
    random.seed(11)
    # Made-up rows: one group holds most rows, a NULL group, repeated values.
    rows = [(i, random.choice(["big"] * 6 + ["small", None]), random.randint(0, 30)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v long")
    got = {r["id"]: r["r"] for r in dense_rank_within(df, "g", "v", "r").collect()}
    want = {r["id"]: r["r"] for r in df.withColumn(
        "r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).collect()}
    assert got == want


def test_number_within_groups_matches_row_number(spark):
    from strata.operators import number_within
    random.seed(13)
    # Made-up rows: a hot group, a NULL group and ties broken by id.
    rows = [(i, random.choice(["hot"] * 5 + ["a", None]), random.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r["id"]: r["n"] for r in number_within(df, "g", order, "n").collect()}
    want = {r["id"]: r["n"] for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_hot_keys_found_and_salted_in_proportion(spark):
    from strata.operators.lookup import _buckets, hot_keys
    # Made-up keys: one holds a third of the rows, NULL a sixth, the rest are spread thin.
    rows = [("HOT",) if i % 3 == 0 else ((None,) if i % 6 == 1 else (f"k{i % 5000}",)) for i in range(60000)]
    df = spark.createDataFrame(rows, "k string")
    hot = hot_keys(df, F.col("k"), sample_fraction=0.2)
    assert set(hot.shares) == {"HOT"}
    assert abs(hot.shares["HOT"] - 1 / 3) < 0.03 and abs(hot.null_share - 1 / 6) < 0.03
    assert _buckets(hot.shares["HOT"], 1000) >= 600
    assert _buckets(0.0001, 1000) == 2


def test_salt_depends_on_the_row_alone(spark):
    from strata.operators.lookup import JOIN_SALT
    fact = spark.createDataFrame([(i, "HOT") for i in range(200)], "id int, k string")
    dim = spark.createDataFrame([("HOT", 1)], "dk string, v int")
    salts = [sorted((r["id"], r[JOIN_SALT]) for r in skew_safe_join(
        part, dim, F.col("k"), F.col("dk"), hot=HotKeys({"HOT": 1.0}), partitions=8, keep_salt=True).collect())
        for part in (fact, fact.repartition(5))]
    assert salts[0] == salts[1] and len({s for _, s in salts[0]}) > 1

"""Change feed and the totals that follow it."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as ch
from strata.plans import changes
from strata.plans.warehouse import warehouse
from tests.oracle import assert_matches

COLUMNS = ["k", "p", "v"]
SCHEMA = "k string, p string, v int"


def made_up_versions(seed):
    """Two versions of a small table with NULLs and repeated rows."""
    rng = random.Random(seed)
    old = [(rng.choice(["a", "b", None]), rng.choice(["x", "X ", None]), rng.choice([1, 2, None])) for _ in range(60)]
    return old, [r for r in old if rng.random() < 0.7] + [(rng.choice(["a", "c"]), "x", 7) for _ in range(9)]


@pytest.mark.parametrize("block", [10_000, 2])
def test_feed_counts_repeats_and_leads_to_the_new_version(spark, monkeypatch, block):
    monkeypatch.setattr(ch, "REPEAT_BLOCK", block)
    rows = made_up_versions(3)
    old, new = (spark.createDataFrame(r, SCHEMA) for r in rows)
    feed = ch.table_changes(old, new, COLUMNS, [F.col("k"), F.upper(F.rtrim("p"))])
    before, after = map(Counter, rows)
    key = lambda r: (r[0], r[1].rstrip(" ").upper()) if None not in r[:2] else None
    removed, added = before - after, after - before
    expected = {("update_before" if key(r) and key(r) in map(key, added) else "delete", n, *r) for r, n in removed.items()}
    expected |= {("update_after" if key(r) and key(r) in map(key, removed) else "insert", n, *r) for r, n in added.items()}
    assert {tuple(r) for r in feed.collect()} == expected
    assert Counter(map(tuple, ch.apply_changes(old, feed, COLUMNS).collect())) == after
    assert ch.table_changes(old, old.repartition(3), COLUMNS, [F.col("k")]).count() == 0


def test_totals_take_rows_back_and_ignore_a_feed_applied_before(spark, tmp_path):
    schema = "order_number string, customer_key long, order_date date, sales_amount int, quantity int, copies long"
    lines = lambda rows: spark.sql("SELECT * FROM VALUES " + ", ".join(rows) + " AS t(o, c, d, s, q, n)").toDF(*[f.split()[0] for f in schema.split(", ")])
    totals = changes.MonthlySales(spark, str(tmp_path))
    totals.apply("load", lines(["('a', 1L, DATE'2024-01-05', 10, 1, 1L)", "('a', 1L, DATE'2024-01-06', 5, 1, 1L)", "('b', 2L, DATE'2024-02-01', 7, 1, 1L)",
                                "('c', NULL, NULL, 3, 1, 2L)", "('d', 1L, DATE'2024-03-01', 1, 1, 1L)"]))
    feed = lines(["('a', 1L, DATE'2024-01-06', 5, 1, -1L)", "('b', 2L, DATE'2024-02-01', 7, 1, -1L)", "('e', 9L, DATE'2024-01-09', NULL, 2, 1L)"])
    totals.apply("feed", feed)
    found = lambda: sorted(map(str, (tuple(r) for r in totals.totals.read().drop("sources").collect())))
    once = found()
    assert once == sorted(["(datetime.date(2024, 1, 1), 2, 2, 2, 10, 3)", "(None, 2, 1, 0, 6, 2)", "(datetime.date(2024, 3, 1), 1, 1, 1, 1, 1)"])
    totals.apply("feed", feed)
    assert found() == once and totals.applied() == ["load", "feed"]


def test_shared_lines_are_stored_once_and_not_compared(spark, mid_dir, tmp_path, monkeypatch):
    folder = tmp_path / "extracts"
    folder.symlink_to(mid_dir)  # another path, so nothing is stored yet
    compared = []
    monkeypatch.setattr(changes, "table_changes", lambda old, new, *rest: compared.extend([old.count(), new.count()]) or ch.table_changes(old, new, *rest))
    changes.silver_sales_changes(spark, str(folder))
    w = warehouse(spark, str(folder))
    shared = w.raw("crm_sales_details").count()
    assert 0 < max(compared) < shared
    versions = changes.order_line_versions(w)
    assert [versions.old.count(), versions.new.count()] == [shared + n for n in compared]


def test_feed_without_changes_keeps_the_totals(spark, tmp_path):
    line = spark.sql("SELECT 'a' AS order_number, 1L AS customer_key, DATE'2024-01-05' AS order_date, 10 AS sales_amount, 1 AS quantity, 1L AS copies")
    totals = changes.MonthlySales(spark, str(tmp_path))
    totals.apply("load", line)
    before = totals.totals.read().drop("sources").collect()
    totals.apply("feed", line.filter("copies = 0"))
    assert totals.totals.read().drop("sources").collect() == before and totals.applied() == ["load", "feed"]

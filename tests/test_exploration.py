import math

from strata.operators import materialize
from strata.plans import exploration
from strata.plans.sql import statement
from tests.oracle import assert_matches


def test_basket_pairs_match_exhaustive_sql(spark, mid_dir):
    assert_matches(exploration.basket_product_pairs(spark, mid_dir), mid_dir, statement("basket_product_pairs"))


def test_pairs_count_lines_without_order_number_once(spark):
    from types import SimpleNamespace
    # Made-up lines: products 1 and 2 share four numbered orders and the lines without a number.
    rows = [(f"o{i}", p) for i in range(4) for p in (1, 2, 3)] + [(None, 1), (None, 2), (None, 2), ("o9", 3)]
    fact = spark.createDataFrame(rows, "order_number string, product_key long")
    pairs = exploration.basket_product_pairs.on(SimpleNamespace(fact_sales=fact)).collect()
    assert [tuple(r)[:5] for r in pairs] == [(1, 2, 5, 5, 5)]


def test_products_of_orders_are_stored_compactly(spark, small_dir, monkeypatch):
    stored = {}

    def recorded(df, label, **options):
        stored[label] = materialize(df, label, **options)
        return stored[label]
    monkeypatch.setattr(exploration, "materialize", recorded)
    exploration.basket_product_pairs(spark, small_dir)
    assert all(".zstd." in file for file in stored["basket-items"].inputFiles())

"""Approximate and exploratory queries over the sales fact.

Sketches keep dashboards cheap on the full fact: a mergeable HyperLogLog
sketch per month for distinct customers, Greenwald-Khanna quantiles per
category, a frequent-items pass for heavy hitters, a join for product
pairs bought together, and a hash-based Bernoulli sample that repeats for
the same seed whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.operators import materialize
from strata.plans.gold import FACT_COLUMNS
from strata.plans.jobs import over_folder

# Sketch precision: 2^16 HyperLogLog registers, a relative standard error
# of about 0.4%; small sets are counted exactly by the sketch's list mode.
HLL_LG_K = 16
# Quantile accuracy: rank error at most 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10_000


@over_folder
def approx_distinct_customers_by_month(w):
    """Lines and approximately distinct customers per order month."""
    f = w.fact_sales.filter(F.col("order_date").isNotNull())
    return (f.groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).alias("customers_approx")))


@over_folder
def approx_sales_quantiles_by_category(w):
    """Approximate median and 90th percentile of line revenue per category."""
    f = w.fact_with("category").filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (f.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def bernoulli_keep(identity: list, fraction: float, seed: int):
    """True for a pseudo-random ``fraction`` of rows, decided by hashing each
    row's identity with the seed: independent per row, and the same on every
    rerun over the same data."""
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(bits)) / F.lit(float(bits))
    return u < F.lit(fraction)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250101


@over_folder
def sample_fact_sales(w):
    """A one-percent Bernoulli sample of the sales fact, repeatable for a fixed seed."""
    keep = bernoulli_keep([F.col("_line_id"), F.col("product_key"), F.col("customer_key")],
                          SAMPLE_FRACTION, SAMPLE_SEED)
    return w.identified_fact_lines.filter(keep).select(*FACT_COLUMNS)


# Heavy hitters: keys holding at least this share of the lines are reported.
HEAVY_SHARE = 0.01
# Candidate support of the frequent-items pass, below the reporting share so
# no key near the threshold is missed.
CANDIDATE_SUPPORT = 0.009


@over_folder
def approx_top_products(w):
    """Products (by number) holding at least one percent of all order lines.

    A single frequent-items pass proposes at most ``1 / CANDIDATE_SUPPORT``
    candidates, which are then counted exactly.
    """
    keys = w.sales.select(match_key(F.col("sls_prd_key")).alias("product_number"))
    total = keys.count()
    known = keys.filter(F.col("product_number").isNotNull())
    found = known.stat.freqItems(["product_number"], CANDIDATE_SUPPORT).collect()
    candidates = [k for k in (found[0][0] if found else []) if k is not None]
    if not candidates:
        return w.spark.createDataFrame([], "product_number string, lines_approx bigint")
    return (known.filter(F.col("product_number").isin(candidates))
            .groupBy("product_number").agg(F.count(F.lit(1)).alias("lines_approx"))
            .filter(F.col("lines_approx") >= F.lit(HEAVY_SHARE * total)))


MIN_ORDERS_TOGETHER = 5


@over_folder
def basket_product_pairs(w):
    """Product pairs bought in the same order, for pairs seen in at least five orders.

    Products of fewer orders can be in no such pair and are left out before the order lines meet each
    other on the order number.  Lines without an order number count as one order.  It may hold a large
    part of the products, so it is kept out of that join: it adds one order to a pair at most.
    """
    items = materialize(w.fact_sales.filter(F.col("product_key").isNotNull())
                        .select("order_number", "product_key").distinct(), "basket-items", compression="zstd")
    orders = materialize(items.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"),
                                                          F.max(F.col("order_number").isNull()).alias("unnumbered"))
                         .filter(F.col("orders") >= MIN_ORDERS_TOGETHER), "basket-products")
    lines = items.filter(F.col("order_number").isNotNull()).join(orders, "product_key", "left_semi")
    a = lines.select("order_number", F.col("product_key").alias("product_a"))
    b = lines.select("order_number", F.col("product_key").alias("product_b"))
    pairs = (a.join(b, "order_number").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= MIN_ORDERS_TOGETHER - 1))
    named = [orders.select(F.col("product_key").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"),
                           F.col("unnumbered").alias(f"unnumbered_{x}")) for x in "ab"]
    both = pairs.join(named[0], "product_a").join(named[1], "product_b")
    together = F.col("together") + (F.col("unnumbered_a") & F.col("unnumbered_b")).cast("long")
    return (both.withColumn("orders_together", together).filter(F.col("orders_together") >= MIN_ORDERS_TOGETHER)
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_to_b")))

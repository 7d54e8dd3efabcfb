"""Jobs over product categories: what was on sale each day, and who bought where."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.plans.jobs import over_folder

FIRST_DAY, LAST_DAY = _dt.date(2017, 1, 1), _dt.date(2024, 12, 31)
SKETCH_SIZE = 16  # log2 of the customers that a sketch holds exactly: beyond them an estimate is within about 1 %


def assortment(versions: DataFrame, first: _dt.date = FIRST_DAY, last: _dt.date = LAST_DAY) -> DataFrame:
    """Products on sale and their mean cost per ``category`` and ``day``, from the validity ranges of product versions.

    A sweep over the days on which something starts or ends.  Starts and ends are summed up per day before they are put in
    order, so no order is longer than the calendar, whatever the size of a category.  Versions of one product that overlap
    count as one product.
    """
    begin, end = F.greatest("valid_from", F.lit(first)), F.date_add(F.coalesce("valid_to", F.lit(last)), 1)
    costed = F.when(F.col("product_cost") > 0, F.col("product_cost"))
    known = (versions.filter(F.col("valid_from").isNotNull() & F.coalesce(F.col("valid_to") >= F.col("valid_from"), F.lit(True)))
             .select("category", match_key(F.col("product_number")).alias("number"), begin.alias("begin"), end.alias("end"),
                     F.coalesce(costed, F.lit(0)).cast("long").alias("cost"), costed.isNotNull().cast("int").alias("costed"))
             .filter((F.col("end") > F.col("begin")) & (F.col("begin") <= F.lit(last))))
    edges = (known.select("category", "number", "cost", "costed", F.explode(F.array(
                 F.struct(F.col("begin").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")))).alias("e"))
             .groupBy("category", "number", "e.day").agg(F.sum("e.sign").alias("rows"), F.sum(F.col("e.sign") * F.col("cost")).alias("cost"),
                                                         F.sum(F.col("e.sign") * F.col("costed")).alias("costed")))
    upto = Window.partitionBy("category", "number").orderBy("day")
    after = F.sum("rows").over(upto)
    on_sale = (after > 0).cast("int") - (after - F.col("rows") > 0).cast("int")
    daily = (edges.withColumn("products", F.when(F.col("number").isNotNull(), on_sale).otherwise(0))
             .groupBy("category", "day").agg(*[F.sum(c).alias(c) for c in ("rows", "cost", "costed", "products")]))
    order = Window.partitionBy("category").orderBy("day")
    levels = daily.select("category", "day", F.lead("day", 1, last + _dt.timedelta(1)).over(order).alias("next"),
                          *[F.sum(c).over(order).alias(c) for c in ("rows", "cost", "costed", "products")])
    return (levels.filter((F.col("rows") > 0) & (F.col("day") <= F.lit(last)))
            .select("category", F.explode(F.sequence("day", F.date_sub(F.least("next", F.lit(last + _dt.timedelta(1))), 1))).alias("day"),
                    F.col("products").cast("long").alias("products"), (F.col("cost") / F.nullif(F.col("costed"), F.lit(0))).alias("avg_cost")))


@over_folder
def assortment_by_category_day(w):
    """Products on sale and their mean cost per category and day."""
    return assortment(w.dim_products_history)


@over_folder
def category_cross_sell(w):
    """Estimated customers who bought in one category but not in another, and in both, for every two categories.

    One pass over the fact makes a theta sketch of each category's customers; every pair then comes from two sketches.
    The only pairs made are those of the result, between rows of one category each.
    """
    sketches = (w.fact_with("category").filter(F.col("customer_key").isNotNull() & F.col("category").isNotNull())
                .groupBy("category").agg(F.theta_sketch_agg("customer_key", SKETCH_SIZE).alias("sketch")))
    a, b = (sketches.select(F.col("category").alias(f"category_{x}"), F.col("sketch").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("category_a") != F.col("category_b"))
    return pairs.select("category_a", "category_b",
                        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("customers_only_a"),
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("customers_both"))

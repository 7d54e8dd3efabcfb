"""Expected revenue per customer, learned from how earlier years of all customers went on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.jobs import over_folder
from strata.session import REPORT_DATE

FADING = 0.8      # weight of a year against the one after it, in a customer's usual revenue
STEPS, LARGEST = 50, 8  # ratios of next to usual revenue are counted in steps of 1 / STEPS, up to LARGEST


def _usual(years: Column, upto: Column) -> Column:
    """A customer's weighted mean revenue of the first ``upto`` years."""
    weigh = lambda i: F.pow(F.lit(FADING), upto - 1 - i)
    past = F.slice(years, 1, upto)
    total = F.aggregate(F.transform(past, lambda r, i: r * weigh(i)), F.lit(0.0), lambda a, b: a + b)
    return total / F.aggregate(F.transform(past, lambda r, i: weigh(i)), F.lit(0.0), lambda a, b: a + b)


def _kind(usual: Column, years: Column, upto: Column) -> Column:
    """Customers who went on alike: by usual revenue (powers of two) and by whether they bought in the last year."""
    return F.when(usual > 0, 2 * F.floor(F.log2(usual + 1)) + (F.element_at(years, upto) > 0).cast("int")).cast("int")


def learned_ratios(panel: DataFrame, last: int) -> DataFrame:
    """``kind, ratio``: the ratio to their usual revenue that foretold the next year best, up to year number ``last``.

    That is the median of the ratios weighted by usual revenue: it makes the summed absolute error smallest.
    """
    seen = panel.select("years", F.explode(F.sequence(F.lit(1), F.lit(last - 1))).alias("upto"))
    usual = _usual(F.col("years"), F.col("upto"))
    seen = seen.select(usual.alias("usual"), _kind(usual, F.col("years"), F.col("upto")).alias("kind"),
                       F.element_at("years", F.col("upto") + 1).alias("next")).filter("kind IS NOT NULL")
    step = F.round(F.greatest(F.least(F.col("next") / F.col("usual"), F.lit(LARGEST)), F.lit(0)) * STEPS)
    steps = seen.groupBy("kind", step.alias("step")).agg(F.sum("usual").alias("weight"))
    by_kind = Window.partitionBy("kind")  # at most STEPS * LARGEST + 1 rows each
    upto = F.sum("weight").over(by_kind.orderBy("step"))
    return (steps.withColumn("reached", upto >= F.sum("weight").over(by_kind) / 2).filter("reached")
            .groupBy("kind").agg((F.min("step") / STEPS).alias("ratio")))


@over_folder
def customer_value_forecast(w):
    """Expected revenue of every customer for the year before and the year after the report date.

    Each forecast rests on the years before its own only: it is the customer's usual revenue times the ratio learned from
    all customers of the same kind.  Someone who has not bought yet is expected to bring nothing.
    """
    year = REPORT_DATE.year
    lines = w.fact_sales.filter(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(REPORT_DATE)))
    first = lines.agg(F.min(F.year("order_date"))).first()[0] or year - 1
    many = year - first
    sums = [F.coalesce(F.sum(F.when(F.year("order_date") == y, F.col("sales_amount"))), F.lit(0)).cast("long") for y in range(first, year)]
    panel = lines.groupBy("customer_key").agg(F.array(*sums).alias("years"))
    out = panel.select("customer_key", "years", F.element_at("years", -1).alias(f"actual_{year - 1}"))
    for target in (year - 1, year):
        upto = many - (year - target)
        name = f"expected_{target}"
        if upto < 1:
            out = out.withColumn(name, F.lit(0.0))
            continue
        usual = _usual(F.col("years"), F.lit(upto))
        ratios = F.broadcast(learned_ratios(panel, upto).withColumnRenamed("kind", "_kind"))  # a few dozen rows
        out = (out.join(ratios, _kind(usual, F.col("years"), F.lit(upto)) == F.col("_kind"), "left")
               .withColumn(name, F.greatest(F.coalesce(usual * F.coalesce("ratio", F.lit(1.0)), F.lit(0.0)), F.lit(0.0))).drop("_kind", "ratio"))
    return out.drop("years")

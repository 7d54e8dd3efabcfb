"""Sales and customer reports over the star schema.

Every report starts from the sales fact (with the attributes it needs) and the
stored dimensions.  Aggregations use Spark's partial aggregation, so a
customer or product holding a large share of the lines is pre-aggregated in
each map task before the shuffle; distinct counts are planned as two-level
aggregations that spread such a key over many tasks.  Windows run only over
already aggregated rows whose number per partition key is bounded by the
calendar (months, years, order days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_diff, month_start, whole_years
from strata.operators import number_within, skew_safe_join, top_k_with_ties, with_ntile
from strata.operators.validity import next_in_order
from strata.plans.jobs import over_folder
from strata.session import REPORT_DATE


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a fraction; NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


# --- customers -------------------------------------------------------------

@over_folder
def customers_by_country(w):
    """Customers and dimension rows per country as stored in the customer dimension."""
    return (w.dim_customers.groupBy("country")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("dimension_rows")))


@over_folder
def customers_by_gender(w):
    """Customers and dimension rows per integrated gender and marital status."""
    return (w.dim_customers.groupBy("gender", "martial_status")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("dimension_rows")))


def _customer_totals(fact: DataFrame) -> DataFrame:
    """Totals per customer.

    Lines are first summed per order, which also counts the orders; distinct products are counted apart.  Two distinct
    counts in one aggregation would shuffle every line three times over.
    """
    lines = fact.filter(F.col("customer_key").isNotNull())
    totals = (lines.groupBy("customer_key", "order_number")
              .agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_quantity"),
                   F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
              .groupBy("customer_key")
              .agg(F.count("order_number").alias("orders"),
                   _sum0("_sales").alias("total_sales"),
                   _sum0("_quantity").alias("total_quantity"),
                   F.min("_first").alias("first_order"),
                   F.max("_last").alias("last_order")))
    products = (lines.filter(F.col("product_key").isNotNull()).select("customer_key", "product_key").distinct()
                .groupBy("customer_key").agg(F.count(F.lit(1)).alias("_products")))
    return (totals.join(products, "customer_key", "left")
            .withColumn("products", F.coalesce("_products", F.lit(0).cast("long"))).drop("_products"))


@over_folder
def customer_report(w):
    """Per-customer profile: age, orders, revenue, units, products, order span and averages."""
    ref = F.lit(REPORT_DATE)
    dim = w.dim_customers.select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        whole_years(F.col("birthdate"), REPORT_DATE).alias("age"))
    totals = _customer_totals(w.fact_sales)
    lifespan = month_diff(F.col("first_order"), F.col("last_order"))
    return (totals.join(dim, "customer_key", "left")
            .select("customer_key", "customer_number", "full_name", F.col("age").cast("int"),
                    "orders", "total_sales", "total_quantity", "products", "first_order", "last_order",
                    lifespan.cast("int").alias("lifespan_months"),
                    month_diff(F.col("last_order"), ref).cast("int").alias("recency_months"),
                    _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
                    F.when(F.coalesce(lifespan, F.lit(0)) == 0, F.col("total_sales").cast("double"))
                    .otherwise(_ratio(F.col("total_sales"), lifespan)).alias("avg_monthly_spend")))


# Segment rule parameters: relationship length in months and spend threshold.
SEGMENT_MONTHS = 12
SEGMENT_SPEND = 5000


@over_folder
def customer_segments(w):
    """Customers and revenue per segment: VIP, Regular (long relationship) or New."""
    report = customer_report.on(w)
    long_term = F.col("lifespan_months") >= SEGMENT_MONTHS
    segment = (F.when(long_term & (F.col("total_sales") > SEGMENT_SPEND), F.lit("VIP"))
               .when(long_term, F.lit("Regular"))
               .otherwise(F.lit("New")))
    return (report.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_sales").cast("long").alias("total_sales")))


def age_band(age: Column) -> Column:
    """Band label of an age in whole years."""
    return (F.when(age.isNull(), F.lit("unknown"))
            .when(age < 20, F.lit("under 20"))
            .when(age < 30, F.lit("20-29"))
            .when(age < 40, F.lit("30-39"))
            .when(age < 50, F.lit("40-49"))
            .when(age < 60, F.lit("50-59"))
            .otherwise(F.lit("60 and over")))


@over_folder
def sales_by_age_band(w):
    """Lines, customers and revenue per customer age band on the report date."""
    f = w.fact_with("birthdate")
    age = F.when(F.col("customer_key").isNotNull(), whole_years(F.col("birthdate"), REPORT_DATE))
    return (f.groupBy(age_band(age).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("customer_key").alias("customers"),
                 _sum0("sales_amount").alias("total_sales")))


def _dated_customer_lines(w) -> DataFrame:
    return w.fact_sales.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


@over_folder
def cohort_retention(w):
    """Active customers of each first-purchase month cohort in each later month."""
    months = (_dated_customer_lines(w)
              .select("customer_key", month_start(F.col("order_date")).alias("month"))
              .distinct())
    per_customer = Window.partitionBy("customer_key")
    months = months.withColumn("cohort", F.min("month").over(per_customer))
    active = (months.groupBy("cohort", month_diff(F.col("cohort"), F.col("month")).cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (months.filter(F.col("month") == F.col("cohort"))
             .groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")))
    return (active.join(sizes, "cohort")
            .select("cohort", "month_offset", "cohort_size", "active_customers"))


@over_folder
def rfm_scores(w):
    """Recency, frequency and monetary quintile scores per customer."""
    base = (_dated_customer_lines(w).groupBy("customer_key")
            .agg(F.datediff(F.lit(REPORT_DATE), F.max("order_date")).cast("int").alias("recency_days"),
                 F.countDistinct("order_number").alias("frequency"),
                 _sum0("sales_amount").alias("monetary")))
    key = F.col("customer_key").asc()
    scored = with_ntile(base, "r_score", [F.col("recency_days").desc(), key], 5)
    scored = with_ntile(scored, "f_score", [F.col("frequency").asc(), key], 5)
    scored = with_ntile(scored, "m_score", [F.col("monetary").asc(), key], 5)
    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score",
                         (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm"))


@over_folder
def days_between_orders(w):
    """Per customer: number of order days and the mean and largest gap between them."""
    days = _dated_customer_lines(w).select("customer_key", "order_date").distinct()
    by_date = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(by_date)))
    return (gaps.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("order_days"),
                 F.avg("gap").alias("avg_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days")))


@over_folder
def monthly_new_customers(w):
    """Customers whose first order falls in each month, with the running customer base."""
    first = (_dated_customer_lines(w).groupBy("customer_key")
             .agg(month_start(F.min("order_date")).alias("month")))
    per_month = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_customers", F.sum("new_customers").over(upto).cast("long"))


@over_folder
def top_customers_by_revenue(w):
    """The ten customers with the highest revenue, ties at the boundary included."""
    totals = (w.fact_sales.filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(_sum0("sales_amount").alias("total_sales")))
    top = top_k_with_ties(totals, "total_sales", 10, "rank")
    names = w.dim_customers.select("customer_key", "customer_number")
    return (top.join(names, "customer_key", "left")
            .select("customer_key", "customer_number", "total_sales", "rank"))


# --- products --------------------------------------------------------------

@over_folder
def products_by_category(w):
    """Current products and their mean cost per category."""
    return (w.dim_products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.avg("product_cost").alias("avg_cost")))


# Cost bands: (label, upper bound exclusive); the last band is open-ended.
COST_BANDS = [("below 100", 100), ("100-499", 500), ("500-999", 1000), ("1000 and above", None)]


@over_folder
def product_cost_segments(w):
    """Current products per cost band."""
    cost = F.col("product_cost")
    band = None
    for label, upper in COST_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = F.when(cost < upper, F.lit(label)) if band is None else band.when(cost < upper, F.lit(label))
    return w.dim_products.groupBy(band.alias("cost_band")).agg(F.count(F.lit(1)).alias("products"))


def _product_totals(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("product_key").isNotNull())
            .groupBy("product_key")
            .agg(F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"),
                 _sum0("sales_amount").alias("total_sales"),
                 _sum0("quantity").alias("total_quantity"),
                 F.min("order_date").alias("first_sale"),
                 F.max("order_date").alias("last_sale")))


@over_folder
def product_report(w):
    """Per-product profile: category, cost, orders, customers, revenue, units and sale span."""
    dim = w.dim_products.select("product_key", "product_name", "category", "subcategory", "product_cost")
    totals = _product_totals(w.fact_sales)
    return (totals.join(dim, "product_key", "left")
            .select("product_key", "product_name", "category", "subcategory", "product_cost",
                    "orders", "customers", "total_sales", "total_quantity", "first_sale", "last_sale",
                    month_diff(F.col("first_sale"), F.col("last_sale")).cast("int").alias("lifespan_months"),
                    month_diff(F.col("last_sale"), F.lit(REPORT_DATE)).cast("int").alias("recency_months"),
                    _ratio(F.col("total_sales"), F.col("total_quantity")).alias("avg_selling_price"),
                    _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_revenue")))


@over_folder
def product_yoy_performance(w):
    """Yearly revenue per product against the product's average year and its previous year."""
    f = w.fact_with().filter(F.col("product_key").isNotNull() & F.col("order_year").isNotNull())
    yearly = f.groupBy("product_key", "order_year").agg(_sum0("sales_amount").alias("current_sales"))
    product = Window.partitionBy("product_key")
    by_year = product.orderBy("order_year")
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return (yearly
            .withColumn("avg_sales", F.avg("current_sales").over(product))
            .withColumn("py_sales", F.lag("current_sales").over(by_year))
            .select("product_key", "order_year", "current_sales", "avg_sales",
                    diff_avg.alias("diff_avg"),
                    F.when(diff_avg > 0, "above").when(diff_avg < 0, "below").otherwise("equal").alias("avg_flag"),
                    "py_sales",
                    diff_py.alias("diff_py"),
                    F.when(diff_py > 0, "increase").when(diff_py < 0, "decrease")
                    .when(diff_py == 0, "no change").alias("py_flag")))


def dense_rank_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Dense rank of ``value`` (descending) within each ``group``, without a
    per-group window: the distinct (group, value) pairs are numbered within
    their group by one range-partitioned pass, so a group holding most of the
    rows is spread over many tasks like any other."""
    pairs = df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).distinct()
    ranks = number_within(pairs, "_g", [F.col("_v").desc_nulls_last()], name)
    # Rows meet their rank through a salted join on a hash of the pair (the
    # pair itself is compared exactly), so a pair shared by a large share of
    # the rows is split over several tasks.
    same_pair = lambda lcol, rcol: lcol(group).eqNullSafe(rcol("_g")) & lcol(value).eqNullSafe(rcol("_v"))
    joined = skew_safe_join(df, ranks, F.xxhash64(F.col(group), F.col(value)),
                            F.xxhash64(F.col("_g"), F.col("_v")), condition=same_pair)
    return joined.drop("_g", "_v")


@over_folder
def rank_products_within_category(w):
    """Every current product ranked by revenue within its category, with its share."""
    totals = (w.fact_sales.filter(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.sum("sales_amount").alias("_sales")))
    products = (w.dim_products.select("product_key", "category")
                .join(totals, "product_key", "left")
                .select("product_key", "category",
                        F.coalesce(F.col("_sales"), F.lit(0)).cast("long").alias("total_sales")))
    category_totals = (products.groupBy(F.col("category").alias("_category"))
                       .agg(F.sum("total_sales").alias("_category_sales")))
    ranked = dense_rank_within(products, "category", "total_sales", "rank_in_category")
    shared = ranked.join(category_totals, F.col("category").eqNullSafe(F.col("_category")))
    return shared.select(
        "product_key", "category", "total_sales", "rank_in_category",
        _ratio(F.col("total_sales"), F.col("_category_sales")).alias("share_of_category"))


@over_folder
def top_products_by_revenue(w):
    """The ten current products with the highest and the ten with the lowest revenue,
    ties at the boundary included."""
    totals = (w.fact_sales.filter(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(_sum0("sales_amount").alias("total_sales")))
    n = totals.count()
    top = top_k_with_ties(totals, "total_sales", 10, "top_rank", True, "_ties")
    bottom = top_k_with_ties(totals, "total_sales", 10, "bottom_rank", False, "_ties")
    # Everything ranked above a top value is itself in the top set, so the
    # number of products at or above it is top_rank - 1 + ties; the rest are below.
    top = top.select(F.lit("top").alias("side"), "product_key", "total_sales", "top_rank",
                     (F.lit(n) - F.col("top_rank") - F.col("_ties") + 2).cast("int").alias("bottom_rank"))
    bottom = bottom.select(F.lit("bottom").alias("side"), "product_key", "total_sales",
                           (F.lit(n) - F.col("bottom_rank") - F.col("_ties") + 2).cast("int").alias("top_rank"),
                           "bottom_rank")
    names = w.dim_products.select("product_key", "product_name")
    return (top.unionByName(bottom).join(names, "product_key", "left")
            .select("side", "product_key", "product_name", "total_sales", "top_rank", "bottom_rank"))


# --- sales over time and place -------------------------------------------

@over_folder
def sales_by_year(w):
    """Lines, orders, customers, revenue and units per order year."""
    return (w.fact_with().groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


def _monthly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


@over_folder
def sales_by_month(w):
    """Lines, orders, customers, revenue and units per calendar month of the order."""
    return _monthly(w.fact_sales)


@over_folder
def running_total_monthly_sales(w):
    """Monthly revenue with its running total overall and within the year."""
    monthly = (w.fact_sales.filter(F.col("order_date").isNotNull())
               .groupBy(month_start(F.col("order_date")).alias("month"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    in_year = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(F.col("total_sales"), F.lit(0))
    return monthly.select("month", "total_sales",
                          F.sum(value).over(upto).cast("long").alias("running_total"),
                          F.sum(value).over(in_year).cast("long").alias("year_to_date"))


@over_folder
def moving_average_monthly_price(w):
    """Mean unit price per month and its mean over the month and the two before it."""
    monthly = (w.fact_sales.filter(F.col("order_date").isNotNull() & F.col("price").isNotNull())
               .groupBy(month_start(F.col("order_date")).alias("month"))
               .agg(F.avg("price").alias("avg_price")))
    index = F.year("month") * 12 + F.month("month")
    last_three = Window.orderBy(index).rangeBetween(-2, 0)
    return monthly.select("month", "avg_price", F.avg("avg_price").over(last_three).alias("moving_avg_3"))


@over_folder
def category_share_of_sales(w):
    """Revenue per product category and its percentage of all revenue."""
    per_category = (w.fact_with("category").groupBy("category")
                    .agg(_sum0("sales_amount").alias("total_sales")))
    everything = Window.partitionBy()
    return per_category.select(
        "category", "total_sales",
        _ratio(F.col("total_sales") * 100, F.sum("total_sales").over(everything)).alias("share_pct"))


@over_folder
def sales_by_country(w):
    """Lines, customers, revenue and units per customer country."""
    return (w.fact_with("country").groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


@over_folder
def sales_by_product_line(w):
    """Lines, revenue and units per product line and order year."""
    return (w.fact_with("product_line").groupBy("product_line", "order_year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


@over_folder
def sales_rollup_category_year(w):
    """Revenue by category, subcategory and year with subtotals and a grand total."""
    rolled = (w.fact_with("category", "subcategory").rollup("category", "subcategory", "order_year")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("sales_amount").cast("long").alias("total_sales")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "category", "subcategory", "order_year",
                         "lines", "total_sales")


@over_folder
def order_fulfilment_days(w):
    """Per order month, mean days from order to shipping and to due date."""
    f = w.fact_sales.filter(F.col("order_date").isNotNull())
    to_ship = F.datediff("shipping_date", "order_date")
    to_due = F.datediff("due_date", "order_date")
    return (f.groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count("shipping_date").alias("ship_lines"),
                 F.avg(to_ship).alias("avg_days_to_ship"),
                 F.count("due_date").alias("due_lines"),
                 F.avg(to_due).alias("avg_days_to_due")))


@over_folder
def order_summary(w):
    """One row per order: lines, customer, first order date, totals and distinct products."""
    return (w.fact_sales.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("product_key").alias("distinct_products")))


@over_folder
def product_cost_history(w):
    """Cost of every product version next to the cost of the version before it.

    One row per version of the type-2 product dimension; ``previous_cost`` is
    the cost of the same product number's preceding version (by start), so
    price-list changes can be tracked across versions.
    """
    versions = w.dim_products_history.select("version_key", "product_number", "product_key_full",
                                             "valid_from", "valid_to", "product_cost")
    # The preceding version is the successor of each row in descending order.
    order = [F.col("valid_from").desc_nulls_last(), F.col("version_key").desc()]
    paired = next_in_order(versions, "product_number", order, F.col("product_cost"), "previous_cost")
    return paired.select("version_key", "product_number", "product_key_full", "valid_from", "valid_to",
                         "product_cost", "previous_cost",
                         (F.col("product_cost") - F.col("previous_cost")).alias("cost_change"))


# Order value bands: (label, upper bound exclusive); the last band is open-ended.
ORDER_VALUE_BANDS = [("under 50", 50), ("50-199", 200), ("200-999", 1000), ("1000 and above", None)]


@over_folder
def order_value_bands(w):
    """Orders and revenue per band of order value (the order's summed line revenue)."""
    orders = (w.fact_sales.groupBy("order_number")
              .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("_value")))
    value = F.col("_value")
    band = None
    for label, upper in ORDER_VALUE_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = F.when(value < upper, F.lit(label)) if band is None else band.when(value < upper, F.lit(label))
    return (orders.groupBy(band.alias("value_band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_value").cast("long").alias("total_sales")))


@over_folder
def gross_margin_by_category_month(w):
    """Monthly revenue, cost and gross margin per category, at the product cost valid on the order date.

    Lines are summed per month and product version before the versions are looked up.  Only lines with an
    amount, a quantity and a known cost (above 0) are costed.
    """
    whole = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    sold = (w.fact_sales_as_of.groupBy(month_start(F.col("order_date")).alias("month"), "version_key")
            .agg(_sum0("sales_amount").alias("sales"),
                 F.sum(F.when(whole, F.col("sales_amount"))).alias("whole_sales"),
                 F.sum(F.when(whole, F.col("quantity"))).alias("units")))
    versions = w.dim_products_history.select("version_key", "product_cost", "category")
    costed = F.col("product_cost") > 0
    totals = (sold.join(versions, "version_key", "left").groupBy("month", "category")
              .agg(F.sum("sales").alias("total_sales"),
                   F.coalesce(F.sum(F.when(costed, F.col("whole_sales"))), F.lit(0)).alias("costed_sales"),
                   F.coalesce(F.sum(F.when(costed, F.col("units") * F.col("product_cost"))), F.lit(0)).alias("cost")))
    margin = F.col("costed_sales") - F.col("cost")
    return totals.withColumns({"margin": margin, "margin_pct": _ratio(100 * margin, F.col("costed_sales"))})


@over_folder
def sales_by_customer_segment_month(w):
    """Monthly revenue per customer segment, each customer in the segment held at the end of that month."""
    monthly = (w.fact_sales.groupBy("customer_key", month_start(F.col("order_date")).alias("month"))
               .agg(F.sum("sales_amount").alias("sales")))
    # One row per customer and month, so a customer's window is bounded by the calendar.
    so_far = Window.partitionBy("customer_key").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spend = F.coalesce(F.sum(F.when(F.col("month").isNotNull(), F.col("sales"))).over(so_far), F.lit(0))
    age = month_diff(F.min("month").over(so_far), F.col("month"))
    segment = (F.when(F.col("customer_key").isNull() | F.col("month").isNull(), "n/a")
               .when(F.col("_age") < 12, "New").when(F.col("_spend") > 5000, "VIP").otherwise("Regular"))
    return (monthly.withColumns({"_spend": spend, "_age": age})
            .groupBy("month", segment.alias("segment"))
            .agg(F.count("customer_key").alias("customers"), F.sum("sales").alias("total_sales")))


@over_folder
def sales_forecast_by_category(w):
    """Monthly revenue forecast per category for the year before and the year after the report date.

    A forecast rests on the years before its own.  It is the mean of the category's revenue per day over
    all that history and over the same calendar month only, times the days of the month; each year
    further back weighs half as much.
    """
    target_years = [REPORT_DATE.year - 1, REPORT_DATE.year]
    last = F.lit(REPORT_DATE.replace(year=REPORT_DATE.year - 1, month=12))
    actual = (w.fact_with("category").filter(F.col("order_date") < F.lit(REPORT_DATE))
              .groupBy(F.col("category").alias("_c"), month_start(F.col("order_date")).alias("_m"))
              .agg(_sum0("sales_amount").alias("revenue")))
    starts = actual.groupBy(F.col("_c").alias("category")).agg(F.min("_m").alias("_start"))
    same = F.col("category").eqNullSafe(F.col("_c")) & (F.col("month") == F.col("_m"))

    def with_revenue(months: DataFrame) -> DataFrame:
        return months.join(actual, same, "left").select("category", "month", F.coalesce("revenue", F.lit(0)).alias("revenue"))

    def every_month(begin: Column, end: Column) -> Column:
        return F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("month")

    days = F.dayofmonth(F.last_day("month"))
    weight = F.pow(F.lit(0.5), F.col("year") - F.year("month"))
    history = (with_revenue(starts.select("category", every_month(F.col("_start"), last)))
               .withColumn("year", F.explode(F.array(*[F.lit(y) for y in target_years]))).filter(F.year("month") < F.col("year"))
               .groupBy(F.col("category").alias("_h"), "year", F.month("month").alias("_month"))
               .agg(F.sum(weight * F.col("revenue")).alias("_revenue"), F.sum(weight * days).alias("_days")))
    rates = history.groupBy("_h", "year").agg(
        (F.sum("_revenue") / F.sum("_days")).alias("_overall"),
        F.map_from_entries(F.collect_list(F.struct("_month", F.col("_revenue") / F.col("_days")))).alias("_by_month"))
    wanted = with_revenue(starts.select("category", every_month(F.lit(REPORT_DATE.replace(year=target_years[0])),
                                                                F.lit(REPORT_DATE.replace(month=12)))))
    joined = wanted.join(rates, F.col("category").eqNullSafe(F.col("_h")) & (F.year("month") == F.col("year")), "left")
    per_day = (F.col("_overall") + F.coalesce(F.try_element_at("_by_month", F.month("month")), F.col("_overall"))) / 2
    return joined.select("category", "month", F.when(F.col("month") < F.lit(REPORT_DATE), F.col("revenue")).alias("actual"),
                         F.greatest(F.coalesce(per_day * days, F.lit(0.0)), F.lit(0.0)).alias("forecast"))

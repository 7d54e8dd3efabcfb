"""Data-quality checks on the raw extracts and the warehouse layers.

Each check states a rule the cleansing relies on or silently repairs, and
lists or counts the rows that break it.  Profiles over many columns compute
all their counts in one pass over the table and unpivot the single result
row, instead of scanning once per column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    align_customer_number, country, crm_gender, erp_gender, int_to_date, marital_status, match_key, product_line,
    remove_hyphens, repaired_price, repaired_sales,
)
from strata.functions.dates import is_valid_int_date
from strata.operators import derive_end_dates, materialize
from strata.operators.similar import nearest_texts
from strata.plans.jobs import over_folder
from strata.schemas import BRONZE, SOURCE_ORDER
from strata.session import LOAD_TIME


def _unpivot(row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into rows, one per struct."""
    return row.select(F.inline(F.array(*structs)))


@over_folder
def dq_customer_duplicates(w):
    """CRM customer ids that are NULL or appear more than once in the raw extract."""
    raw = w.raw("crm_cust_info")
    whole_row = F.struct(*raw.columns)
    groups = (raw.groupBy("cst_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.countDistinct(whole_row).alias("distinct_versions"),
                   F.countDistinct("cst_create_date").alias("distinct_dates")))
    return groups.filter((F.col("rows") > 1) | F.col("cst_id").isNull())


@over_folder
def dq_unwanted_spaces(w):
    """Values with leading or trailing spaces, and blank values, in every text column
    of the six raw extracts."""
    parts = []
    for table in SOURCE_ORDER:
        text_cols = [f.name for f in BRONZE[table].fields if f.dataType.typeName() == "string"]
        raw = w.raw(table)
        aggs, structs = [], []
        for c in text_cols:
            v = F.col(c)
            aggs += [F.count(v).alias(f"{c}__n"),
                     F.count_if(v != F.trim(v)).alias(f"{c}__s"),
                     F.count_if(F.trim(v) == "").alias(f"{c}__b")]
            structs.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.col(f"{c}__n").alias("non_null"),
                                    F.col(f"{c}__s").alias("with_outer_spaces"),
                                    F.col(f"{c}__b").alias("blank")))
        parts.append(_unpivot(raw.agg(*aggs), structs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Raw code columns profiled, with the cleansing rule that standardises each.
CODE_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", marital_status),
    ("crm_cust_info", "cst_gndr", crm_gender),
    ("crm_prd_info", "prd_line", product_line),
    ("erp_cust_az12", "gen", erp_gender),
    ("erp_loc_a101", "cntry", country),
    ("erp_px_cat_g1v2", "maintenance", lambda c: c),
]


@over_folder
def dq_code_values(w):
    """Each distinct raw code value, its count, and the standard value it is mapped to."""
    out = None
    for table, column, rule in CODE_COLUMNS:
        part = (w.raw(table).groupBy(F.col(column).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "raw_value", "rows", rule(F.col("raw_value")).alias("mapped_to")))
        out = part if out is None else out.unionByName(part)
    return out


@over_folder
def dq_invalid_sales_dates(w):
    """Raw order lines whose integer dates are unusable or out of order, with the first reason."""
    raw = w.raw("crm_sales_details")
    o, s, d = (F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    od, sd, dd = (int_to_date(c, "null") for c in (o, s, d))
    reason = (F.when(~is_valid_int_date(o) | o.isNull(), "order_invalid")
              .when(~is_valid_int_date(s) | s.isNull(), "ship_invalid")
              .when(~is_valid_int_date(d) | d.isNull(), "due_invalid")
              .when(od > sd, "order_after_ship")
              .when(od > dd, "order_after_due"))
    return (raw.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                       "sls_due_dt", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


@over_folder
def dq_sales_amount_faults(w):
    """Raw order lines per amount, price and quantity fault, with what the cleansing repairs."""
    raw = w.raw("crm_sales_details")
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    new_s, new_p = repaired_sales(s, q, p), repaired_price(s, q, p)
    faults = {
        "sales_null": s.isNull(),
        "sales_not_positive": s <= 0,
        "sales_mismatch": s.isNotNull() & p.isNotNull() & q.isNotNull() & (s > 0) & (s != F.abs(p) * q),
        "price_null": p.isNull(),
        "price_not_positive": p <= 0,
        "quantity_null": q.isNull(),
        "quantity_not_positive": q <= 0,
    }
    lines = raw.select(*[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in faults.items()],
                       (new_s.isNotNull() & (s.isNull() | (new_s != s))).alias("_repaired"),
                       (new_s.isNull() | new_p.isNull()).alias("_still_null"))
    aggs, structs = [], []
    for name in faults:
        f = F.col(name)
        aggs += [F.count_if(f).alias(f"{name}__n"),
                 F.count_if(f & F.col("_repaired")).alias(f"{name}__r"),
                 F.count_if(f & F.col("_still_null")).alias(f"{name}__s")]
        structs.append(F.struct(F.lit(name).alias("fault"), F.col(f"{name}__n").alias("rows"),
                                F.col(f"{name}__r").alias("repaired_sales"),
                                F.col(f"{name}__s").alias("still_null")))
    return _unpivot(lines.agg(*aggs), structs).filter(F.col("rows") > 0)


@over_folder
def dq_orphan_fact_rows(w):
    """Fact lines without a product or customer key, by dimension and reason."""
    f = w.fact_lines
    product = (f.filter(F.col("product_key").isNull())
               .groupBy(F.when(F.col("sls_prd_key").isNull(), "null_key")
                        .otherwise("no_current_version").alias("reason"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.countDistinct(match_key(F.col("sls_prd_key"))).alias("distinct_keys"))
               .select(F.lit("product").alias("dimension"), "reason", "rows", "distinct_keys"))
    customer = (f.filter(F.col("customer_key").isNull())
                .groupBy(F.when(F.col("sls_cust_id").isNull(), "null_key")
                         .otherwise("unknown_id").alias("reason"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("sls_cust_id").alias("distinct_keys"))
                .select(F.lit("customer").alias("dimension"), "reason", "rows", "distinct_keys"))
    return product.unionByName(customer)


@over_folder
def dq_product_dates(w):
    """Product keys with exported ends before starts, derived ranges ending before they
    start, or other than one open version."""
    raw = w.raw("crm_prd_info")
    start = F.col("prd_start_dt").cast("date")
    versions = derive_end_dates(
        raw, "prd_key", [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
        start, "_end")
    per_key = (versions.groupBy("prd_key")
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("export_end_before_start"),
                    F.count_if(F.col("_end") < start).alias("derived_end_before_start"),
                    F.count_if(F.col("_end").isNull()).alias("open_versions")))
    return per_key.filter((F.col("export_end_before_start") > 0) | (F.col("derived_end_before_start") > 0)
                          | (F.col("open_versions") != 1))


@over_folder
def dq_dimension_key_duplicates(w):
    """Natural keys held by more than one dimension row, which multiply fact rows."""
    def dupes(df, dimension, natural, key):
        return (df.filter(natural.isNotNull()).groupBy(natural.alias("natural_key"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
                .filter(F.col("rows") > 1)
                .select(F.lit(dimension).alias("dimension"), "natural_key", "rows", "min_key", "max_key"))
    customers = dupes(w.dim_customers, "customer", F.col("customer_id").cast("string"), "customer_key")
    products = dupes(w.dim_products, "product", match_key(F.col("product_number")), "product_key")
    return customers.unionByName(products)


@over_folder
def dq_products_without_category(w):
    """Category ids used by products that the category list does not contain."""
    per_id = (w.products.filter(F.col("cat_id").isNotNull())
              .groupBy("cat_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.count_if(F.col("prd_end_dt").isNull()).alias("current_products")))
    known = w.categories.select(match_key(F.col("id")).alias("_id")).filter(F.col("_id").isNotNull())
    return (per_id.join(known, match_key(F.col("cat_id")) == F.col("_id"), "left_anti")
            .select("cat_id", "versions", "current_products"))


@over_folder
def erp_customers_without_crm(w):
    """ERP demographic and location rows whose cleansed customer number matches no CRM customer."""
    crm = w.customers.select(match_key(F.col("cst_key")).alias("_key")).filter(F.col("_key").isNotNull())

    def orphans(df, source):
        return (df.join(crm, match_key(F.col("cid")) == F.col("_key"), "left_anti")
                .select(F.lit(source).alias("source"), "cid"))
    return orphans(w.demographics, "erp_cust_az12").unionByName(orphans(w.locations, "erp_loc_a101"))


@over_folder
def erp_customer_match_proposals(w):
    """The nearest CRM customers for ERP customer numbers that match none, at most two typing errors away.

    Proposed are only customers to whom no row of the same ERP source belongs already.  Both sides of these joins grow with
    the customers, so they shuffle, whatever the size of the compressed extracts suggests.
    """
    customers = w.customers.select("cst_id", "cst_key", match_key(F.col("cst_key")).alias("key")).filter(F.col("key").isNotNull())

    def proposals(table, align):
        rows = w.raw(table).select("cid", match_key(align(F.col("cid"))).alias("_cid")).filter(F.col("cid").isNotNull()).distinct()
        plain = F.trim(F.replace(F.upper("cid"), F.lit("-"), F.lit("")))
        marked = F.instr(plain, "AW")
        number = F.when(marked > 0, F.substring(plain, marked, F.length(plain))).otherwise(plain)
        lost = rows.join(customers.hint("merge"), F.col("_cid") == F.col("key"), "left_anti").select(number.alias("erp_number"))
        free = materialize(customers.join(rows.hint("merge"), F.col("_cid") == F.col("key"), "left_anti"), "free-customers")
        found = nearest_texts(lost, free.select("key")).join(free.hint("merge"), F.col("target") == F.col("key"))
        counts = found.groupBy(F.col("query").alias("_query")).agg(F.count(F.lit(1)).alias("proposals"))
        return found.join(counts.hint("merge"), F.col("query") == F.col("_query")).select(
            F.lit(table).alias("source"), F.col("query").alias("erp_number"), F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"), "distance", "proposals")

    return proposals("erp_cust_az12", align_customer_number).unionByName(proposals("erp_loc_a101", remove_hyphens))


@over_folder
def gender_source_conflicts(w):
    """Customers whose known CRM and ERP genders disagree."""
    c = w.customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"))
    e = w.demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = c.join(e, match_key(F.col("cst_key")) == match_key(F.col("_cid")))
    return (joined.filter((F.col("crm_gender") != "n/a") & F.col("erp_gender").isNotNull()
                          & (F.col("crm_gender") != F.col("erp_gender")))
            .select("cst_id", "cst_key", "crm_gender", "erp_gender"))


# Earliest birth date taken as plausible by the check.
OLDEST_BIRTHDATE = _dt.date(1920, 1, 1)


@over_folder
def dq_future_birthdates(w):
    """Raw ERP birth dates after the load time (nulled by the cleansing) or before 1920
    (kept unchecked by it)."""
    b = F.col("bdate")
    reason = (F.when(b > F.lit(LOAD_TIME.date()), "future")
              .when(b < F.lit(OLDEST_BIRTHDATE), "too_old"))
    return (w.raw("erp_cust_az12").select("cid", "bdate", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _count_row(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(table).alias("table_name"), column)


@over_folder
def reconcile_layer_counts(w):
    """Row counts per source table in bronze, silver and gold, with rows dropped and multiplied."""
    silver = {"crm_cust_info": w.customers, "crm_prd_info": w.products, "crm_sales_details": w.sales,
              "erp_cust_az12": w.demographics, "erp_loc_a101": w.locations,
              "erp_px_cat_g1v2": w.categories}
    gold = {"crm_cust_info": ("dim_customers", w.dim_customers),
            "crm_prd_info": ("dim_products", w.dim_products),
            "crm_sales_details": ("fact_sales", w.fact_sales)}
    bronze_rows = silver_rows = gold_rows = None
    for t in SOURCE_ORDER:
        b = _count_row(w.raw(t), t, "bronze_rows")
        s = _count_row(silver[t], t, "silver_rows")
        bronze_rows = b if bronze_rows is None else bronze_rows.unionByName(b)
        silver_rows = s if silver_rows is None else silver_rows.unionByName(s)
        if t in gold:
            name, df = gold[t]
            g = _count_row(df, t, "gold_rows").withColumn("gold_table", F.lit(name))
            gold_rows = g if gold_rows is None else gold_rows.unionByName(g)
    out = bronze_rows.join(silver_rows, "table_name").join(gold_rows, "table_name", "left")
    return out.select(
        "table_name", "bronze_rows", "silver_rows", "gold_table", "gold_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped"),
        F.when(F.col("table_name") == "crm_sales_details",
               F.col("gold_rows") - F.col("silver_rows")).alias("multiplied"))

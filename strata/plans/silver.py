"""Silver layer: one cleansing job per bronze table.

Each job reads one raw table and no other, so the six are independent.  Only
customers (latest record per id) and products (validity ranges per key)
shuffle; the other four are single projections that stay in the scan stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    align_customer_number, category_id, country, crm_gender, erp_gender, int_to_date,
    marital_status, null_if_after, product_line, product_number, remove_hyphens,
    repaired_price, repaired_sales, trim_spaces,
)
from strata.operators import derive_end_dates, keep_latest
from strata.session import LOAD_TIME


def _stamp(load_time: _dt.datetime) -> F.Column:
    return F.lit(load_time).cast("timestamp_ntz").alias("dwh_create_date")


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """One raw row per customer id: the newest by create date (NULL dates lose),
    ties broken by the remaining columns ascending with NULLs first.  Rows
    without an id are dropped first."""
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    return keep_latest(raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], order)


def cleanse_customer_columns(df: DataFrame, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """Trim names and decode marital status and gender."""
    return df.select(
        "cst_id", "cst_key",
        trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        crm_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
        _stamp(load_time))


def silver_customers(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """CRM customers: drop id-less rows, keep the latest record per id, trim and decode."""
    return cleanse_customer_columns(latest_customer_records(raw), load_time)


def silver_products(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME,
                    on_short_key: str = "raise") -> DataFrame:
    """CRM product versions: split the key, default the cost, decode the line and
    derive each version's end from the next version's start.  The exported
    end date is ignored."""
    start = F.col("prd_start_dt").cast("date")
    df = derive_end_dates(
        raw, "prd_key",
        [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
        start, "_end")
    return df.select(
        "prd_id", "prd_key",
        category_id(F.col("prd_key")).alias("cat_id"),
        product_number(F.col("prd_key"), on_short_key).alias("sales_prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        product_line(F.col("prd_line")).alias("prd_line"),
        start.alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        _stamp(load_time))


def silver_sales(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME,
                 true_ship_date: bool = False, on_invalid_date: str = "raise",
                 stamp: bool = True, keep: list[str] = ()) -> DataFrame:
    """CRM order lines: integer dates become dates; amount and price are repaired
    from each other's raw values in a single projection.

    The source load takes the ship date from the due column; that is kept by
    default and ``true_ship_date=True`` reads the real ship column.  ``keep``
    passes identifying columns (file, line) through in front.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    ship_source = "sls_ship_dt" if true_ship_date else "sls_due_dt"
    cols = [
        *keep, "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_to_date(F.col("sls_order_dt"), on_invalid_date).alias("sls_order_dt"),
        int_to_date(F.col(ship_source), on_invalid_date).alias("sls_ship_dt"),
        int_to_date(F.col("sls_due_dt"), on_invalid_date).alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
    ]
    if stamp:
        cols.append(_stamp(load_time))
    return raw.select(*cols)


def silver_demographics(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME,
                        keep_unmarked: bool = False) -> DataFrame:
    """ERP demographics: align customer numbers, null future birth dates, decode gender."""
    return raw.select(
        align_customer_number(F.col("cid"), keep_unmarked).alias("cid"),
        null_if_after(F.col("bdate"), load_time.date()).alias("bdate"),
        erp_gender(F.col("gen")).alias("gen"),
        _stamp(load_time))


def silver_locations(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """ERP locations: remove hyphens from customer numbers, standardise countries."""
    return raw.select(
        remove_hyphens(F.col("cid")).alias("cid"),
        country(F.col("cntry")).alias("cntry"),
        _stamp(load_time))


def silver_categories(raw: DataFrame, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """ERP category list, copied unchanged with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(load_time))


# Silver job per source table, in load order.
SILVER_JOBS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}

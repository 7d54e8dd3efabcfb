"""Declared schemas of the bronze, silver and gold tables.

Bronze tables hold the extracts as typed but uncleansed columns; silver tables
add the cleansed types and the load stamp; gold tables are the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze: one table per source extract, columns in file order.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Load order of the six sources, as the bronze and silver loads run them.
SOURCE_ORDER = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]

# The raw landing table of delivered CSV lines.
EXTRACT_LINES = _schema(
    ("batch_id", L), ("file_name", S), ("line_no", I), ("line", S), ("received_at", TS))

# Events of the web shop's users, with free-form JSON properties.
EVENTS = _schema(
    ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", T.DoubleType()), ("props", S))

STAMP = ("dwh_create_date", TS)

SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), STAMP),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("cat_id", S), ("sales_prd_key", S), ("prd_nm", S),
        ("prd_cost", I), ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), STAMP),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), STAMP),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), STAMP),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), STAMP),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), STAMP),
}

DIM_CUSTOMERS = _schema(
    ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
    ("last_name", S), ("martial_status", S), ("gender", S), ("country", S),
    ("birthdate", D), ("create_date", D))

DIM_PRODUCTS = _schema(
    ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
    ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
    ("product_cost", I), ("product_line", S), ("start_date", D))

FACT_SALES = _schema(
    ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
    ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I))

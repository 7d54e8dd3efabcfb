"""Jobs over the daily and the weekly catch-up deliveries together.

Catch-up files overlap the daily ones, so an order line or a customer record can arrive in
several files.  A file delivered again under a new batch id adds nothing: only its first batch counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators import keep_latest, with_dense_key
from strata.plans.deliveries import TIE_COLUMNS
from strata.plans.jobs import over_folder
from strata.plans.silver import cleanse_customer_columns
from strata.sources import deliveries as dv
from strata.streaming.jobs import SILVER_STREAM_COLUMNS
from strata.streaming.sales import cleanse_delivered_sales

ORDER_LINE = ["_order", "_product"]
SALES_VALUES = ["sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def all_deliveries(w) -> DataFrame:
    """Lines of the daily and the catch-up deliveries."""
    return w.raw("extract_lines").unionByName(w.raw("catchup_lines"))


def first_batch_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the first batch of each file whose name starts with ``prefix``."""
    named = lines.filter(F.col("file_name").startswith(prefix))
    firsts = dv.first_deliveries(named).filter(~F.col("redelivery")).select("batch_id", "file_name")
    return named.join(firsts, ["batch_id", "file_name"], "left_semi")


def accepted_sales(lines: DataFrame) -> DataFrame:
    """Accepted order lines of each sales file's first batch, with the natural key that ties equal lines together.

    Order numbers match as exact text, product numbers ignoring case and trailing spaces.
    """
    parsed = dv.parse_kind(first_batch_lines(lines, dv.SALES_PREFIX), "sales_details")
    rows = dv.accepted_rows(parsed, "crm_sales_details", ["batch_id", "file_name", "line_no", "received_at"])
    return rows.withColumns({"_order": F.col("sls_ord_num"), "_product": match_key(F.col("sls_prd_key"))})


def _has_key() -> Column:
    return F.col("_order").isNotNull() & F.col("_product").isNotNull()


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Order lines found in two or more files, and whether those files differ in their values.

    All files hold the same set of values exactly when every distinct value occurs in every file, that is
    when the distinct (file, values) pairs are as many as files times values.
    """
    held = (accepted_sales(lines).filter(_has_key())
            .groupBy(*ORDER_LINE, "file_name", F.struct(*SALES_VALUES).alias("_values"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("received_at")))
    found = held.groupBy(*ORDER_LINE).agg(
        F.countDistinct("file_name").alias("files"), F.sum("lines").alias("lines"),
        F.min(F.struct("received_at", "file_name")).alias("_first"),
        F.count(F.lit(1)).alias("_pairs"), F.countDistinct("_values").alias("_different"))
    return found.filter(F.col("files") > 1).select(
        F.col("_order").alias("order_number"), F.col("_product").alias("product_number"), "files", "lines",
        F.col("_first.file_name").alias("first_file"),
        (F.col("_pairs") != F.col("files") * F.col("_different")).alias("differs"))


@over_folder
def dq_delivery_duplicates(w):
    """Order lines delivered in two or more different files, which a load by file would count twice."""
    return duplicate_lines(all_deliveries(w))


def latest_lines(lines: DataFrame) -> DataFrame:
    """Of the accepted lines of one order line, those of the file received last; lines without a full key all stay."""
    rows = accepted_sales(lines)
    last = (rows.filter(_has_key()).groupBy(*ORDER_LINE)
            .agg(F.max(F.struct("received_at", "file_name")).alias("_last"))
            .select(*ORDER_LINE, F.col("_last.file_name").alias("file_name")))
    return rows.join(last, [*ORDER_LINE, "file_name"], "left_semi").unionByName(rows.filter(~_has_key()))


@over_folder
def sales_upsert_from_deliveries(w):
    """Cleansed order lines of all deliveries, each with the values delivered last.

    Replaces the stored table of merged order lines and the quarantine of rejected ones.  Both follow from all
    deliveries in the landing tables, so neither their order nor a rerun changes the result.
    """
    lines = all_deliveries(w)
    w.table("quarantine", "merged_sales").publish(dv.rejects_of(lines, "sales_details"))
    merged = cleanse_delivered_sales(latest_lines(lines).drop(*ORDER_LINE, "received_at"))
    return w.table("silver", "merged_sales").replace(merged.select(*SILVER_STREAM_COLUMNS))


def customer_versions(lines: DataFrame) -> DataFrame:
    """Every delivered version of each customer with its validity range and a dense version key.

    A customer has one version per create date, with a NULL date first; the record received last gives its values.
    """
    parsed = dv.parse_kind(first_batch_lines(lines, dv.CUSTOMER_PREFIX), "cust_info")
    records = dv.accepted_rows(parsed, "crm_cust_info", ["received_at"]).filter(F.col("cst_id").isNotNull())
    order = [F.col("received_at").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in TIE_COLUMNS]]
    versions = cleanse_customer_columns(keep_latest(records, ["cst_id", "cst_create_date"], order))
    numbered = with_dense_key(versions, "version_key", [F.col("cst_id").asc(), F.col("cst_create_date").asc_nulls_first()])
    # The version numbered one higher is the next one, if it is the same customer's.
    following = numbered.select((F.col("version_key") - 1).alias("_before"), F.col("cst_id").alias("_id"),
                                F.col("cst_create_date").alias("_next"))
    ranged = numbered.join(following, (F.col("version_key") == F.col("_before")) & (F.col("cst_id") == F.col("_id")), "left")
    return ranged.select(
        "version_key", F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("martial_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"), F.date_sub("_next", 1).alias("valid_to"),
        F.col("_id").isNull().alias("is_current"))


@over_folder
def customer_history(w):
    """Type-2 customer dimension from the delivered customer files."""
    return customer_versions(all_deliveries(w))

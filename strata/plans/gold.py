"""Gold layer: the star schema.

Two dimensions with dense surrogate keys and a sales fact whose keys are
looked up from the stored dimensions by natural key.  Lookups match text keys
ignoring case and trailing spaces (``upper(rtrim(key))``); NULL never
matches; every match adds a row, so duplicate natural keys multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.functions.codes import UNKNOWN
from strata.operators import HotKeys, current_rows, hot_keys_of, skew_safe_join, will_broadcast, with_dense_key

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name",
                    "martial_status", "gender", "country", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "product_cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def integrated_customers(customers: DataFrame, demographics: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, fallback gender and country (no key yet).

    Both ERP joins are customer-sized on each side, so they shuffle; the
    second reuses the first one's partitioning of the customers.  NULL
    customer numbers are spread over tasks instead of piling into one.
    """
    e = demographics.select(F.col("cid").alias("_e_cid"), "bdate", F.col("gen").alias("_e_gen")).hint("merge")
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry").hint("merge")
    df = skew_safe_join(customers.drop("dwh_create_date"), e,
                        match_key(F.col("cst_key")), match_key(F.col("_e_cid")), hot=HotKeys(), keep_salt=True)
    # Same key and salt: the second lookup reuses the first one's partitioning.
    df = skew_safe_join(df, loc, match_key(F.col("cst_key")), match_key(F.col("_l_cid")), hot=HotKeys())
    gender = F.coalesce(F.nullif(F.col("cst_gndr"), F.lit(UNKNOWN)), F.col("_e_gen"), F.lit(UNKNOWN))
    return df.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("martial_status"),
        gender.alias("gender"),
        F.col("cntry").alias("country"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id (then every other column)."""
    df = integrated_customers(customers, demographics, locations)
    return with_dense_key(df, "customer_key", _asc(CUSTOMER_COLUMNS))


def categorised_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category attributes (unmatched ids keep NULLs).

    The category list is a small lookup table; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    k = categories.select(F.col("id").alias("_k_id"), "cat", "subcat", "maintenance")
    return skew_safe_join(products.drop("dwh_create_date"), k,
                          match_key(F.col("cat_id")), match_key(F.col("_k_id")), hot=HotKeys())


def _product_columns(df: DataFrame) -> list[Column]:
    return [
        F.col("prd_id").alias("product_id"),
        F.col("sales_prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
    ]


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes (no key yet)."""
    df = categorised_products(current_rows(products, "prd_end_dt"), categories)
    return df.select(*_product_columns(df), F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current-product dimension keyed 1..N by start date then product number.

    Closed versions are filtered before numbering, so they use up no key.
    """
    df = current_products(products, categories)
    order = _asc(["start_date", "product_number", "product_id"]) + _asc(
        [c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number", "product_id")])
    return with_dense_key(df, "product_key", order)


HISTORY_COLUMNS = ["product_id", "product_key_full", "product_number", "product_name",
                   "category_id", "category", "subcategory", "maintenance", "product_cost",
                   "product_line", "valid_from", "valid_to", "is_current"]


def dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Type-2 product dimension: every version with its validity range and a
    dense version key ordered by product number, start and id."""
    df = categorised_products(products, categories)
    df = df.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key_full"),
        *_product_columns(df)[1:],
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"))
    first = ["product_number", "valid_from", "product_id"]
    order = _asc(first) + _asc([c for c in HISTORY_COLUMNS if c not in first])
    return with_dense_key(df, "version_key", order)


def sales_hot_keys(sales: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Hot product numbers and customer ids of the order lines, from one sampled pass."""
    return tuple(hot_keys_of(sales, [match_key(F.col("sls_prd_key")), F.col("sls_cust_id")]))


def _fact_projection(keys: list[str], keep: list[str] = ()) -> list:
    return [
        F.col("sls_ord_num").alias("order_number"),
        *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    ]


class DuplicateLookupKey(ValueError):
    """A dimension holds a natural key more than once, which would multiply fact rows."""


def require_unique(dim: DataFrame, key: Column, what: str) -> None:
    """Fail when ``key`` occurs in more than one row of ``dim`` (NULL keys never match)."""
    dupes = (dim.select(key.alias("_k")).filter(F.col("_k").isNotNull())
             .groupBy("_k").count().filter(F.col("count") > 1).limit(1).collect())
    if dupes:
        raise DuplicateLookupKey(f"{what} key {dupes[0]['_k']!r} occurs in several dimension rows")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               hot: tuple[HotKeys, HotKeys] | None = None, keep: list[str] = (),
               unique_lookups: bool = False) -> DataFrame:
    """Sales fact: every cleansed order line with its product and customer keys.

    ``products`` and ``customers`` are the stored dimensions.  The product
    match is always the current version, whatever the order date.  Only the
    surrogate keys are looked up here, which keeps the lookup tables and what
    a large warehouse shuffles small; ``with_attributes`` adds the rest.
    ``keep`` carries order-line columns (such as the natural keys) along.
    By default a natural key held by several dimension rows multiplies the
    matching lines, as the source design does; ``unique_lookups=True`` fails
    instead.
    """
    if unique_lookups:
        require_unique(products, match_key(F.col("product_number")), "product")
        require_unique(customers, F.col("customer_id"), "customer")
    hot_products, hot_customers = hot if hot is not None else sales_hot_keys(sales)
    p = products.select(F.col("product_number").alias("_p_number"), "product_key")
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_key")
    df = skew_safe_join(sales, p, match_key(F.col("sls_prd_key")), match_key(F.col("_p_number")),
                        hot=hot_products)
    df = skew_safe_join(df, c, F.col("sls_cust_id"), F.col("_c_id"), hot=hot_customers)
    return df.select(*_fact_projection(["product_key", "customer_key"], keep))


ENRICHED_PRODUCT = ["product_number", "product_name", "category", "subcategory", "product_line"]
ENRICHED_CUSTOMER = ["customer_number", "country", "gender", "birthdate"]
ENRICHED_COLUMNS = FACT_COLUMNS + ENRICHED_PRODUCT + ENRICHED_CUSTOMER + ["order_year"]


def with_attributes(fact: DataFrame, dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """``fact`` with ``attributes`` of the row of ``dimension`` behind its surrogate ``key``; NULL where the key is NULL."""
    if not attributes:
        return fact
    looked_up = dimension.select(F.col(key).alias("_key"), *attributes)
    hot = HotKeys() if will_broadcast(looked_up) else None  # only a shuffled lookup needs to know them
    return skew_safe_join(fact, looked_up, F.col(key), F.col("_key"), hot=hot).drop("_key")


def fact_sales_as_of(sales: DataFrame, history: DataFrame, customers: DataFrame,
                     hot: tuple[HotKeys, HotKeys] | None = None) -> DataFrame:
    """Sales fact whose product key is the version valid on the order date.

    An equi-join on the product number with the validity range as an extra
    predicate; versions per number are few, so the range test runs on a
    handful of candidates per line.  A NULL order date, an order before the
    first version or in a gap gets a NULL key.
    """
    hot_products, hot_customers = hot if hot is not None else sales_hot_keys(sales)
    h = history.select(F.col("product_number").alias("_h_number"), "version_key",
                       F.col("valid_from").alias("_h_from"), F.col("valid_to").alias("_h_to"))

    def in_range(lcol, rcol):
        d = lcol("sls_order_dt")
        return (rcol("_h_from") <= d) & (rcol("_h_to").isNull() | (d <= rcol("_h_to")))

    df = skew_safe_join(sales, h, match_key(F.col("sls_prd_key")), match_key(F.col("_h_number")),
                        condition=in_range, hot=hot_products)
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_key")
    df = skew_safe_join(df, c, F.col("sls_cust_id"), F.col("_c_id"), hot=hot_customers)
    return df.select(*_fact_projection(["version_key", "customer_key"]))

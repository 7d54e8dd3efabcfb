"""A warehouse over one folder of source extracts.

``Warehouse`` wires the silver jobs, the stored dimensions and the fact for
one input folder.  The dimensions are stored once per state of the extracts
(below the checkpoint folder) and the fact is built from those stored copies, so
keys never shift between readers.  Later sessions read what is stored.  The fact is stored too, with its keys: reports read it with
column pruning, and look up only the dimension attributes that they use.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.publish import VersionedTable
from strata.plans import gold, silver
from strata.schemas import BRONZE
from strata.session import LOAD_TIME, storage_root
from strata.sources import read_source
from strata.sources.tables import LANDING_TABLES

DERIVED_RULES = 4  # raise this when the rules of a stored derived table change, so that it is built anew

class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, load_time: _dt.datetime = LOAD_TIME):
        self.spark = spark
        self.folder = folder
        self.load_time = load_time

    def raw(self, table: str, line_id: bool = False) -> DataFrame:
        return read_source(self.spark, self.folder, table, line_id)

    def table(self, layer: str, name: str) -> VersionedTable:
        """A stored table of this folder's warehouse, the same in every session."""
        return VersionedTable(self.spark, f"{storage_root(self.spark, self.folder)}/{layer}/{name}")

    def stored(self, name: str, build: Callable[[], DataFrame], deliveries: bool = False,
               compression: str | None = None) -> DataFrame:
        """A table derived from the extracts, stored once for their present state and read by every later session.

        With ``deliveries`` it also depends on the delivered files.
        """
        table = self.table(f"derived/{self.delivered_state if deliveries else self.state}", name)
        if table.current() is None:
            table.publish(build(), compression=compression)
        return table.read()

    def _state_of(self, tables) -> str:
        files = [s for s in source_state(self.spark, self.folder) if s[0].split(".")[0] in tables]
        return hashlib.sha256(repr((files, self.load_time, DERIVED_RULES)).encode()).hexdigest()[:16]

    @cached_property
    def state(self) -> str:
        """Identifies the six extracts as they are, the load time, and the rules that derived tables follow."""
        return self._state_of(BRONZE)

    @cached_property
    def delivered_state(self) -> str:
        """As ``state``, with the delivered files."""
        return self._state_of([*BRONZE, *LANDING_TABLES])

    # silver ---------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("crm_cust_info"), self.load_time)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw("crm_prd_info"), self.load_time)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw("crm_sales_details"), self.load_time)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw("erp_cust_az12"), self.load_time)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw("erp_loc_a101"), self.load_time)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw("erp_px_cat_g1v2"), self.load_time)

    # gold -----------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.stored("dim_customers",
                           lambda: gold.dim_customers(self.customers, self.demographics, self.locations))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.stored("dim_products", lambda: gold.dim_products(self.products, self.categories))

    @cached_property
    def dim_products_history(self) -> DataFrame:
        return self.stored("dim_products_history",
                           lambda: gold.dim_products_history(self.products, self.categories))

    @cached_property
    def hot_keys(self):
        return gold.sales_hot_keys(self.raw("crm_sales_details"))

    @cached_property
    def fact_lines(self) -> DataFrame:
        """The stored fact, keyed from the stored dimensions.

        Lines without a product or customer also hold that natural key (for referential checks); for all
        others the dimension has it, and a copy would be a large part of the stored fact.
        """
        def build() -> DataFrame:
            fact = gold.fact_sales(self.sales, self.dim_products, self.dim_customers,
                                   hot=self.hot_keys, keep=["sls_prd_key", "sls_cust_id"])
            return fact.withColumns({natural: F.when(F.col(key).isNull(), F.col(natural)) for natural, key in
                                     (("sls_prd_key", "product_key"), ("sls_cust_id", "customer_key"))})
        return self.stored("fact_lines", build, compression="zstd")

    @property
    def identified_fact_lines(self) -> DataFrame:
        """The fact with ``_line_id``, its source lines' identity, looked up anew: only a repeatable sample needs it."""
        sales = silver.silver_sales(self.raw("crm_sales_details", line_id=True), self.load_time, keep=["_line_id"])
        return gold.fact_sales(sales, self.dim_products, self.dim_customers, hot=self.hot_keys, keep=["_line_id"])

    def fact_with(self, *attributes: str) -> DataFrame:
        """The sales fact with its order year and the named dimension attributes; only their dimensions are read."""
        fact = self.fact_sales.withColumn("order_year", F.year("order_date"))
        fact = gold.with_attributes(fact, self.dim_products, "product_key",
                                    [a for a in attributes if a in gold.ENRICHED_PRODUCT])
        return gold.with_attributes(fact, self.dim_customers, "customer_key",
                                    [a for a in attributes if a in gold.ENRICHED_CUSTOMER])

    @property
    def fact_sales_enriched(self) -> DataFrame:
        return self.fact_with(*gold.ENRICHED_PRODUCT, *gold.ENRICHED_CUSTOMER).select(*gold.ENRICHED_COLUMNS)

    @property
    def fact_sales(self) -> DataFrame:
        """The sales fact: the stored fact's own columns."""
        return self.fact_lines.select(*gold.FACT_COLUMNS)

    @property
    def fact_sales_as_of(self) -> DataFrame:
        return gold.fact_sales_as_of(self.sales, self.dim_products_history, self.dim_customers,
                                     hot=self.hot_keys)


def source_state(spark: SparkSession, folder: str) -> tuple:
    """Name, size and modification time of every table in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((s.getPath().getName(), fs.getContentSummary(s.getPath()).getLength(), s.getModificationTime())
                        for s in fs.listStatus(path)))


_OPEN: dict[tuple[str, str], tuple[tuple, Warehouse]] = {}


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of ``folder`` for this Spark application, built anew when a source table changed."""
    key, state = (spark.sparkContext.applicationId, folder), source_state(spark, folder)
    if key not in _OPEN or _OPEN[key][0] != state:
        _OPEN[key] = (state, Warehouse(spark, folder))
    return _OPEN[key][1]

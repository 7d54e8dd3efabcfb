"""Following corrections of the order lines: a change feed between two versions, and totals kept up to date from it."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.changes import apply_changes, differing_counts, signed_copies, table_changes
from strata.operators.publish import VersionedTable
from strata.plans import gold
from strata.plans.catchup import sales_upsert_from_deliveries
from strata.plans.jobs import over_folder
from strata.session import storage_root
from strata.streaming.jobs import stream_sales_extract_to_silver

LINE_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                "sls_sales", "sls_quantity", "sls_price"]


class FeedMismatch(RuntimeError):
    """Applying a change feed to the old version did not give the new one."""


class LineVersions(NamedTuple):
    """Two stored versions of the order lines.

    Both hold the ``shared`` lines, which are stored once; ``before`` and ``after`` are the other lines of the old and of
    the new version.  A shared line occurs equally often in both, so whatever differs shows in these two parts.
    """
    shared: DataFrame
    before: DataFrame
    after: DataFrame

    @property
    def old(self) -> DataFrame:
        return self.shared.unionByName(self.before)

    @property
    def new(self) -> DataFrame:
        return self.shared.unionByName(self.after)


def order_line_versions(w) -> LineVersions:
    """The stored order lines before and after the catch-up deliveries corrected them."""
    def part(name, lines):
        return w.stored(name, lambda: lines().select(*LINE_COLUMNS), deliveries=True)
    return LineVersions(part("order_lines_shared", lambda: w.sales),
                        part("order_lines_before", lambda: stream_sales_extract_to_silver.on(w)),
                        part("order_lines_after", lambda: sales_upsert_from_deliveries.on(w)))


@over_folder
def silver_sales_changes(w):
    """Change feed between two stored versions of the cleansed order lines.

    The old version holds the daily deliveries as they came, the new one also the catch-up files, with every order
    line as delivered last.  Before the feed is returned, it is applied to the old version and must give the new one;
    it takes back no more copies than the old version's own part holds, so the shared lines stay as they are.
    """
    versions = order_line_versions(w)
    key = [F.col("sls_ord_num"), match_key(F.col("sls_prd_key"))]

    def build():
        feed = table_changes(versions.before, versions.after, LINE_COLUMNS, key)
        return feed.select("change", "copies", *LINE_COLUMNS)

    feed = w.stored("order_line_changes", build, deliveries=True)
    applied = apply_changes(versions.before, feed, LINE_COLUMNS)
    if not differing_counts(applied, versions.after, LINE_COLUMNS).isEmpty():
        raise FeedMismatch("the change feed does not lead from the old order lines to the new ones")
    return feed


class MonthlySales:
    """Stored monthly sales totals that follow a change feed without reading unchanged order lines.

    ``parts/source=<id>/month=<month>`` holds, for the first load and for every feed, the lines and sums that it added or
    took back per order and customer.  A feed changes only its months: their parts are added up anew, which also
    gives the distinct orders and customers, and the other months' totals stay.  ``totals`` has a version
    for every step.  A feed is known by its id and counts once.
    """

    SUMS = ["lines", "sales", "with_sales", "units", "with_units"]
    PART = "order_number string, customer_key long, " + ", ".join(f"{c} long" for c in SUMS) + ", month date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.totals = VersionedTable(spark, f"{self.root}/totals")

    def _part(self, source: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/parts/{source}")

    def _read_part(self, source: str) -> DataFrame:
        part = self._part(source)
        return self.spark.read.schema(self.PART).parquet(part.data_path(part.current()))

    def applied(self) -> list[str]:
        """Ids of the load and the feeds in the totals, in order."""
        rows = self.totals.read()
        return [] if rows is None else rows.select("sources").first()["sources"]

    def apply(self, source: str, lines: DataFrame) -> None:
        """Take in fact ``lines``, each counted ``copies`` times (negative: taken back), unless ``source`` was before."""
        known = self.applied()
        if source in known:
            return
        n = F.col("copies")
        self._part(source).publish(
            lines.groupBy(F.trunc("order_date", "month").alias("month"), "order_number", "customer_key").agg(
                F.sum(n).alias("lines"), F.sum(n * F.col("sales_amount")).alias("sales"),
                F.sum(F.when(F.col("sales_amount").isNotNull(), n).otherwise(0)).alias("with_sales"),
                F.sum(n * F.col("quantity")).alias("units"),
                F.sum(F.when(F.col("quantity").isNotNull(), n).otherwise(0)).alias("with_units")), partition_by=["month"])
        months = [r["month"] for r in self._read_part(source).select("month").distinct().collect()]
        changed = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(None in months))
        # Partition filters: only the changed months' folders are read.
        parts = reduce(DataFrame.unionByName, [self._read_part(each).filter(changed) for each in [*known, source]])
        if known:  # a single part is added up already
            parts = parts.groupBy("month", "order_number", "customer_key").agg(*[F.sum(c).alias(c) for c in self.SUMS])
        left = parts.filter("lines > 0")
        fresh = left.groupBy("month").agg(
            F.sum("lines").alias("lines"),
            F.when(F.sum("with_sales") > 0, F.coalesce(F.sum("sales"), F.lit(0))).alias("total_sales"),
            F.when(F.sum("with_units") > 0, F.coalesce(F.sum("units"), F.lit(0))).alias("total_quantity"))
        # Each distinct count on its own: side by side, every row would be shuffled once per count and once for the sums.
        for name, column in (("orders", "order_number"), ("customers", "customer_key")):
            counts = (left.select(F.col("month").alias("_month"), column).distinct()
                      .groupBy("_month").agg(F.count(column).alias(name)))
            fresh = fresh.join(counts, F.col("month").eqNullSafe(F.col("_month"))).drop("_month")
        fresh = fresh.select("month", "lines", "orders", "customers", "total_sales", "total_quantity")
        if known:
            fresh = fresh.unionByName(self.totals.read().filter(~changed).select(*fresh.columns))
        self.totals.publish(fresh.withColumn("sources", F.array(*[F.lit(s) for s in [*known, source]])))


def keyed_lines(w, lines: DataFrame) -> DataFrame:
    """Order lines with ``copies`` as fact lines, keyed from the stored dimensions."""
    return gold.fact_sales(lines, w.dim_products, w.dim_customers, keep=["copies"])


@over_folder
def monthly_sales_from_changes(w):
    """Monthly sales totals after the change feed, with each month's revenue before it.

    The totals of the old order lines are stored first and then follow the feed alone.
    """
    feed = silver_sales_changes.on(w)
    state = w.delivered_state
    totals = MonthlySales(w.spark, f"{storage_root(w.spark, w.folder)}/derived/{state}/monthly_sales")
    if not totals.applied():
        totals.apply("load", keyed_lines(w, order_line_versions(w).old.withColumn("copies", F.lit(1).cast("long"))))
    before = w.spark.read.parquet(totals.totals.data_path(totals.totals.versions()[0]))
    totals.apply("corrections", keyed_lines(w, feed.withColumn("copies", signed_copies()).drop("change")))
    earlier = before.select(F.col("month").alias("_month"), F.col("total_sales").alias("previous_sales"))
    return (totals.totals.read().join(earlier, F.col("month").eqNullSafe(F.col("_month")), "left")
            .select("month", "lines", "orders", "customers", "total_sales", "total_quantity", "previous_sales"))

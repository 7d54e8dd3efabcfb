"""Order lines joined, as they stream in, to the customer records that arrive soon after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources import deliveries as dv

RECORD = ["cst_firstname", "cst_lastname", "cst_create_date"]


def order_lines(delivered: DataFrame) -> DataFrame:
    """Accepted order lines with their delivery."""
    return dv.accepted_rows(dv.parse_kind(delivered, "sales_details"), "crm_sales_details", ["batch_id", "file_name", "line_no", "received_at"]).select(
        "batch_id", "file_name", "line_no", F.col("received_at").cast("timestamp").alias("ordered_at"), "sls_ord_num", "sls_cust_id")


def customer_records(delivered: DataFrame) -> DataFrame:
    """Accepted customer records with their delivery."""
    rows = dv.ingest_customers(delivered).filter(F.col("cst_id").isNotNull())
    return rows.select(F.col("batch_id").alias("customer_batch"), F.col("file_name").alias("customer_file"), F.col("line_no").alias("customer_line_no"),
                       F.col("received_at").cast("timestamp").alias("updated_at"), "cst_id", *RECORD)


def soon_after(lines: DataFrame, records: DataFrame, within: str) -> DataFrame:
    """Pairs of an order line and a record of its customer received with it or up to ``within`` later."""
    return lines.join(records, (F.col("sls_cust_id") == F.col("cst_id")) & (F.col("updated_at") >= F.col("ordered_at"))
                      & (F.col("updated_at") <= F.col("ordered_at") + F.expr(f"INTERVAL {within}")))


class CustomerUpdates:
    """Two streams over the landing table: one stores the order lines, the other their pairs with customer records.

    Both sides of the join carry a watermark, so lines and records older than the time limit (and ``lateness``, how much
    later than others a file may be seen) are forgotten.  Progress is kept in checkpoint folders, and the file
    sinks commit each micro-batch once.  Files delivered again are paired too and sorted out when the result is read.
    """

    def __init__(self, spark: SparkSession, root: str, within: str = "24 hours", lateness: str = "7 days"):
        self.spark, self.root, self.within, self.lateness = spark, root.rstrip("/"), within, lateness

    def _store(self, rows: DataFrame, name: str, available_now: bool) -> StreamingQuery:
        writer = (rows.writeStream.format("parquet").option("path", f"{self.root}/{name}")
                  .option("checkpointLocation", f"{self.root}/checkpoint-{name}"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def start(self, delivered: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        lines = order_lines(delivered).filter(F.col("sls_cust_id").isNotNull()).withWatermark("ordered_at", self.lateness)
        records = customer_records(delivered).withWatermark("updated_at", self.lateness)
        pairs = soon_after(lines, records, self.within).select("batch_id", "file_name", "line_no", "customer_batch", "customer_file",
                                                               "customer_line_no", *RECORD)
        return [self._store(order_lines(delivered), "lines", available_now), self._store(pairs, "pairs", available_now)]

    def result(self, deliveries: DataFrame) -> DataFrame:
        """Every order line with its customer records, or once with NULLs if it has none yet.

        ``deliveries`` are the landing table's lines: only each file's first delivery counts.
        """
        firsts = dv.first_deliveries(deliveries).filter(~F.col("redelivery")).select(F.col("batch_id").alias("_batch"), F.col("file_name").alias("_file"))
        first = lambda df, batch, file: df.join(firsts, (F.col(batch) == F.col("_batch")) & (F.col(file) == F.col("_file")), "left_semi")
        lines = first(self.spark.read.parquet(f"{self.root}/lines"), "batch_id", "file_name")
        pairs = first(first(self.spark.read.parquet(f"{self.root}/pairs"), "batch_id", "file_name"), "customer_batch", "customer_file")
        return lines.join(pairs.drop("customer_batch"), ["batch_id", "file_name", "line_no"], "left").select(
            "file_name", "line_no", "sls_ord_num", "sls_cust_id", "customer_file", "customer_line_no", *RECORD)

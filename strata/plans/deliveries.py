"""Jobs over delivered extract files: ingest, quarantine, batch reporting,
late arrivals, the incremental order-line load and the customer upsert."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import keep_latest
from strata.plans.jobs import over_folder
from strata.plans.silver import cleanse_customer_columns
from strata.schemas import SILVER
from strata.session import LOAD_TIME, storage_root
from strata.sources import deliveries as dv


@over_folder
def ingest_sales_extract(w):
    """Delivered sales lines parsed by position into typed order lines (all batches).

    Replaces the stored bronze table of delivered order lines and the quarantine of rejected ones.
    """
    lines = w.raw("extract_lines")
    w.table("quarantine", "sales_details").publish(dv.rejects_of(lines, "sales_details"))
    return w.table("bronze", "delivered_sales").replace(dv.ingest_sales(lines), dv.INGESTED_SALES)


@over_folder
def ingest_customer_extract(w):
    """Delivered customer lines parsed by position into typed CRM customer rows.

    Replaces the stored bronze table of delivered customers and the quarantine of rejected lines.
    """
    lines = w.raw("extract_lines")
    w.table("quarantine", "cust_info").publish(dv.rejects_of(lines, "cust_info"))
    return w.table("bronze", "delivered_customers").replace(dv.ingest_customers(lines))


@over_folder
def extract_rejects(w):
    """Delivered lines of both extract kinds that fail the typed parse, with the reason."""
    return w.table("quarantine", "all").replace(dv.rejects(w.raw("extract_lines")))


def batch_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: kind, arrival, data, accepted and rejected lines, re-delivery flag.

    Each line is read and split once and judged by the kind of its file.
    """
    kind = dv.kind_of(F.col("file_name"))
    reason = F.lit("other")
    for name, (_, table) in dv.KINDS.items():
        reason = F.when(kind == name, dv.reject_reason(table)).otherwise(reason)
    split = dv.split_fields(lines.withColumn("line", dv.clean_line(F.col("line"))))
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    batches = (split.select("batch_id", "file_name", "received_at", is_data.alias("_data"), reason.alias("_reason"))
               .groupBy("batch_id", "file_name")
               .agg(F.min("received_at").alias("received_at"), F.count_if("_data").alias("data_lines"),
                    F.count_if(F.col("_data") & F.col("_reason").isNull()).alias("accepted")))
    return dv.mark_redeliveries(batches).select(
        "batch_id", "file_name", kind.alias("kind"), "received_at", "data_lines", "accepted",
        (F.col("data_lines") - F.col("accepted")).alias("rejected"), "redelivery")


@over_folder
def extract_batch_report(w):
    """Per delivered file: kind, arrival, line counts and whether it repeats an earlier delivery."""
    return batch_report(w.raw("extract_lines"))


def late_files(lines: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_hours`` after their business day ended."""
    batches = lines.groupBy("batch_id", "file_name").agg(F.min("received_at").alias("received_at"))
    digits = F.regexp_extract(F.col("file_name"), r"(?:sales_details_|cust_info_)([0-9]{8})", 1)
    file_date = F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
    due_at = F.date_add(F.col("file_date"), 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", due_at, F.col("received_at")) / F.lit(3_600_000_000.0)
    return (batches.withColumn("file_date", file_date)
            .filter(F.col("file_date").isNotNull())
            .select("batch_id", "file_name", "file_date", "received_at", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > max_delay_hours))


@over_folder
def late_file_arrivals(w):
    """Delivered files that arrived more than a day after their business date ended."""
    return late_files(w.raw("extract_lines"))


BUCKETS = 256  # parts in which the lines taken are filed by file name
TAKEN = "batch_id bigint, file_name string, first_line int, last_line int, bucket int"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int").alias("bucket")


def line_ranges(lines: DataFrame) -> DataFrame:
    """``lines`` of deliveries as ranges of consecutive line numbers: one row for a delivery taken whole."""
    place = F.row_number().over(Window.partitionBy("batch_id", "file_name").orderBy("line_no"))
    return (lines.select("batch_id", "file_name", "line_no").distinct().withColumn("_run", F.col("line_no") - place)
            .groupBy("batch_id", "file_name", "_run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("_run"))


class IncrementalSalesLoad:
    """Appends newly delivered sales lines to an order-line folder, once each.

    Layout under ``root``: ``lines/run=<id>/`` holds the rows appended by one run, ``taken/run=<id>/`` the
    delivered lines it took (as ranges per delivery), ``quarantine/run=<id>/`` those of them that were rejected, and ``committed/<id>`` is an empty file made last.  Folders of a run without
    that file (a run stopped half-way) are ignored, and the next run takes its lines again.  A delivery
    may be spread over several runs: each takes the lines not taken before.  Lines of a file that an
    earlier delivery brought are a re-delivery and add nothing.  What was taken is filed by file name, and a run reads only
    the part that holds the files in its input, so it does not slow down as the load grows older.  ``derive`` turns the accepted new lines into
    the rows to append (by default the typed order lines themselves).
    """

    def __init__(self, spark: SparkSession, root: str, derive=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.derive = derive or (lambda rows: rows)

    def _path(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def committed(self) -> list[str]:
        """Ids of the finished runs."""
        fs, path = self._path(f"{self.root}/committed")
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _read(self, part: str) -> DataFrame | None:
        runs = self.committed()
        return self.spark.read.parquet(*[f"{self.root}/{part}/run={run}" for run in runs]) if runs else None

    def loaded(self) -> DataFrame | None:
        """All committed rows."""
        return self._read("lines")

    def quarantined(self) -> DataFrame | None:
        """Rejected lines of all committed runs, with the reason."""
        return self._read("quarantine")

    def _taken(self, sales: DataFrame) -> DataFrame | None:
        """Line ranges taken by committed runs, read only where the files of ``sales`` are kept."""
        runs = self.committed()
        if not runs:
            return None
        here = [r[0] for r in sales.select(_bucket()).distinct().collect()]  # at most BUCKETS numbers
        stored = self.spark.read.schema(TAKEN).option("basePath", f"{self.root}/taken").parquet(
            *[f"{self.root}/taken/run={run}" for run in runs])
        return stored.filter(F.col("bucket").isin(here))

    def run(self, extract_lines: DataFrame, run_id: str | None = None) -> int:
        """Load every sales line not yet taken; returns the number of batches that had any."""
        run_id = run_id or uuid.uuid4().hex
        sales = extract_lines.filter(F.col("file_name").startswith(dv.SALES_PREFIX))
        batches = dv.first_deliveries(sales)
        wanted = ~F.col("redelivery")
        taken = self._taken(sales)
        if taken is not None:
            owners = taken.groupBy(F.col("file_name").alias("_file")).agg(F.min("batch_id").alias("_owner"))
            batches = batches.join(owners, F.col("file_name") == F.col("_file"), "left")
            wanted = F.coalesce(F.col("batch_id") == F.col("_owner"), wanted)
        new = (sales.select("batch_id", "file_name", "line_no")
               .join(batches.filter(wanted).select("batch_id", "file_name"), ["batch_id", "file_name"], "left_semi"))
        if taken is not None:
            known = taken.select(F.col("batch_id").alias("_batch"), "first_line", "last_line")
            new = new.join(known, (F.col("batch_id") == F.col("_batch")) & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left_anti")
        folder = f"{self.root}/taken/run={run_id}"
        line_ranges(new).withColumn("bucket", _bucket()).write.partitionBy("bucket").parquet(folder)
        ranges = self.spark.read.schema(TAKEN).parquet(folder).select(F.col("batch_id").alias("_batch"), "first_line", "last_line")
        count = ranges.select("_batch").distinct().count()
        if count:
            delivered = sales.join(ranges, (F.col("batch_id") == F.col("_batch"))
                                   & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left_semi")
            dv.rejects_of(delivered, "sales_details").write.parquet(f"{self.root}/quarantine/run={run_id}")
            rows = self.derive(dv.ingest_sales(delivered))
            rows.write.parquet(f"{self.root}/lines/run={run_id}")
            fs, marker = self._path(f"{self.root}/committed/{run_id}")
            fs.create(marker, False).close()
        return count


def progress_root(w, name: str, table: str = "extract_lines") -> str:
    """Folder of a load's progress and output, found again by later sessions.

    It belongs to the landing table's oldest file: new files continue the load, and a table
    written anew starts another one.
    """
    path = w.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{w.folder.rstrip('/')}/{table}.parquet")
    fs = path.getFileSystem(w.spark.sparkContext._jsc.hadoopConfiguration())
    files = [(s.getModificationTime(), s.getPath().getName(), s.getLen()) for s in fs.listStatus(path)]
    oldest = min(f for f in files if not f[1].startswith(("_", ".")))
    return f"{storage_root(w.spark, w.folder)}/{name}/{'-'.join(map(str, oldest))}"


@over_folder
def incremental_sales_load(w):
    """Order lines appended by the incremental load: each sales file's first delivery, once.

    A later call takes up the load where the last committed run left it.
    """
    loader = IncrementalSalesLoad(w.spark, progress_root(w, "incremental_sales"))
    loader.run(w.raw("extract_lines"))
    rows = loader.loaded()
    return rows if rows is not None else w.spark.createDataFrame([], dv.INGESTED_SALES)


def first_batch_customers(lines: DataFrame) -> DataFrame:
    """Accepted customer lines of the first delivery of each customer file."""
    batches = dv.first_deliveries(lines.filter(F.col("file_name").startswith(dv.CUSTOMER_PREFIX)))
    firsts = batches.filter(~F.col("redelivery")).select("batch_id")
    return dv.ingest_customers(lines.join(firsts, "batch_id", "left_semi"))


TIE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def upsert_customers(current: DataFrame, delivered: DataFrame, load_time=LOAD_TIME) -> DataFrame:
    """Merge delivered customer records into the cleansed customer table.

    Per id the newest record wins (NULL dates lose); on equal dates a
    delivered record beats a stored one and a later arrival beats an earlier
    one.  A delivered winner is cleansed as the silver rules do; a stored
    winner is kept as it is.  Replaying the same deliveries changes nothing.
    """
    stored = current.select("cst_id", *TIE_COLUMNS, "cst_create_date",
                            F.lit(0).alias("_source"), F.lit(None).cast("timestamp_ntz").alias("_arrived"),
                            F.lit(True).alias("_clean"))
    new = delivered.filter(F.col("cst_id").isNotNull()).select(
        "cst_id", *TIE_COLUMNS, "cst_create_date", F.lit(1).alias("_source"),
        F.col("received_at").alias("_arrived"), F.lit(False).alias("_clean"))
    order = [F.col("cst_create_date").desc_nulls_last(), F.col("_source").desc(),
             F.col("_arrived").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in TIE_COLUMNS]
    winners = keep_latest(stored.unionByName(new), ["cst_id"], order)
    cleansed = cleanse_customer_columns(winners.filter(~F.col("_clean")), load_time)
    kept = winners.filter(F.col("_clean")).select(
        "cst_id", *TIE_COLUMNS, "cst_create_date", F.lit(load_time).cast("timestamp_ntz").alias("dwh_create_date"))
    return cleansed.unionByName(kept)


@over_folder
def customer_upsert_from_extract(w):
    """Cleansed customer table after merging the delivered customer records.

    The merged rows become the stored silver customer table.
    """
    merged = upsert_customers(w.customers, first_batch_customers(w.raw("extract_lines")), w.load_time)
    return w.table("silver", "crm_cust_info").replace(merged, SILVER["crm_cust_info"])

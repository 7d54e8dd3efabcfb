"""Typed scans of the source extracts.

Sources are read with their declared schema (never inferred), so a column
whose physical type drifts fails the read instead of silently changing the
warehouse.  Parquet scans keep filter and column pushdown: callers select the
columns they need and Catalyst prunes the rest at the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.materialize import materialize
from strata.schemas import BRONZE, EVENTS, EXTRACT_LINES

LANDING_TABLES = ("extract_lines", "catchup_lines")  # daily and weekly deliveries, as raw lines
SCHEMAS = {**BRONZE, **{t: EXTRACT_LINES for t in LANDING_TABLES}, "events": EVENTS}


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str, line_id: bool = False) -> DataFrame:
    """Read one source table from ``folder`` with its declared columns and types.

    ``line_id=True`` adds ``_line_id``, a hash of the file and the row's index
    in it: a stable identity of each source row, whatever the partitioning.
    """
    schema = SCHEMAS[table]
    df = spark.read.parquet(_path(folder, table))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if line_id:
        cols.append(F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_line_id"))
    return df.select(*cols)


def read_sources(spark: SparkSession, folder: str, tables=None) -> dict[str, DataFrame]:
    """Read several source tables (all six extracts by default)."""
    return {t: read_source(spark, folder, t) for t in (tables or list(BRONZE))}


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed CSV scan of one delivered extract file or folder.

    The header line is skipped and fields bind by position to the declared
    schema; nothing is quoted, so quotes and spaces stay in the text, and an
    empty field is NULL.  Rows that do not fit the schema are kept in
    ``_corrupt_record`` so the caller can count and set them aside.
    """
    schema = T.StructType(BRONZE[table].fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .csv(path))


# Source file of each extract, as the source systems deliver them.
EXTRACT_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}


class TooManyRejects(ValueError):
    """A CSV extract held more rows that do not fit its schema than allowed."""


def load_extract(spark: SparkSession, path: str, table: str, max_errors: int = 10):
    """Typed rows and rejected lines of one CSV extract.

    All columns are written out once before splitting, because the CSV
    reader only notices a bad field when that field is read; the split then
    sees every reject.  More than ``max_errors`` rejects fail the load.
    Returns ``(rows, rejects)``.
    """
    stored = materialize(read_extract(spark, path, table), f"extract-{table}", compression="zstd")
    bad = F.col("_corrupt_record").isNotNull()
    rejects = stored.filter(bad).select("_corrupt_record")
    count = rejects.count()
    if count > max_errors:
        raise TooManyRejects(f"{table}: {count} rows do not fit the schema (at most {max_errors} allowed)")
    return stored.filter(~bad).drop("_corrupt_record"), rejects

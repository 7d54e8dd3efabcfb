"""Parsing delivered CSV files held as raw lines.

Deliveries arrive as files; each row of the landing table is one raw line of
one delivered file (a batch).  Parsing is positional and all in Spark
expressions: the final carriage return is dropped, line 1 (the header) and
empty lines are skipped, and the line is split on every comma (there is no
quoting, so quotes and spaces stay in the text).  A line is accepted when it
has the expected number of fields and every typed field holds a value of its
type; an empty field is NULL.  Rejected lines keep their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE

SALES_PREFIX = "sales_details_"
CUSTOMER_PREFIX = "cust_info_"

# Extract kinds: file-name prefix, target table, and the types of its fields by position.
KINDS = {
    "sales_details": (SALES_PREFIX, "crm_sales_details"),
    "cust_info": (CUSTOMER_PREFIX, "crm_cust_info"),
}

# Schema of accepted sales lines: delivery identity, then the order-line columns.
INGESTED_SALES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.IntegerType())] + BRONZE["crm_sales_details"].fields)

_INTEGER = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_line(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def kind_of(file_name: Column) -> Column:
    """'sales_details', 'cust_info' or 'other', from the file-name prefix."""
    return (F.when(file_name.startswith(SALES_PREFIX), F.lit("sales_details"))
            .when(file_name.startswith(CUSTOMER_PREFIX), F.lit("cust_info"))
            .otherwise(F.lit("other")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with their text cleaned; empty lines dropped."""
    return (lines.withColumn("line", clean_line(F.col("line")))
            .filter((F.col("line_no") != 1) & (F.col("line") != "")))


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line; NULL past the end."""
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def _field_ok(text: Column, dtype: T.DataType) -> Column:
    """An empty field, or a value of the field's type written plainly."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = text.rlike(_INTEGER) & text.try_cast(dtype.simpleString()).isNotNull()
    elif isinstance(dtype, T.DateType):
        ok = text.rlike(_ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    else:
        ok = F.lit(True)
    return (text == "") | ok


def _typed(text: Column, dtype: T.DataType) -> Column:
    value = F.nullif(text, F.lit(""))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype.simpleString())


def split_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_fields``, the text between the commas.

    The fields come out of a generator of one row per line: a plain column would be put into every expression that
    reads a field, and each line split again for each of them.
    """
    return lines.select("*", F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("_fields"))


def reject_reason(table: str) -> Column:
    """Why a split line does not fit ``table``; NULL when it does."""
    fields = BRONZE[table].fields
    values_ok = F.lit(True)
    for i, field in enumerate(fields):
        if not isinstance(field.dataType, T.StringType):
            values_ok = values_ok & _field_ok(_field(i), field.dataType)
    return F.when(F.size("_fields") != len(fields), F.lit("field_count")).when(~values_ok, F.lit("bad_value"))


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Data lines of one extract kind with ``fields``, ``accepted`` and ``reason``.

    The extra columns of the landing table (batch, file, line number, arrival)
    are kept.
    """
    prefix, table = KINDS[kind]
    df = data_lines(lines.filter(F.col("file_name").startswith(prefix)))
    return split_fields(df).withColumn("reason", reject_reason(table))


def typed_columns(table: str) -> list[Column]:
    """The table's columns from the split line, by position."""
    return [_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(BRONZE[table].fields)]


def accepted_rows(parsed: DataFrame, table: str, keep: list[str]) -> DataFrame:
    """Accepted lines bound by position to the table's columns."""
    return parsed.filter(F.col("reason").isNull()).select(*keep, *typed_columns(table))


def ingest_sales(lines: DataFrame) -> DataFrame:
    """Accepted sales lines with their batch, file and line number."""
    return accepted_rows(parse_kind(lines, "sales_details"), "crm_sales_details",
                         ["batch_id", "file_name", "line_no"])


def ingest_customers(lines: DataFrame) -> DataFrame:
    """Accepted customer lines with their batch, file, line number and arrival time."""
    return accepted_rows(parse_kind(lines, "cust_info"), "crm_cust_info",
                         ["batch_id", "file_name", "line_no", "received_at"])


def rejects_of(lines: DataFrame, kind: str) -> DataFrame:
    """Rejected lines of one extract kind with the reason."""
    return (parse_kind(lines, kind).filter(F.col("reason").isNotNull())
            .select("batch_id", "file_name", "line_no", "line", "reason"))


def rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of both extract kinds with the reason."""
    return rejects_of(lines, "sales_details").unionByName(rejects_of(lines, "cust_info"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per batch with ``redelivery``: false only for the first delivery of
    its file (by arrival, then batch id).

    The first delivery per file name is an aggregate (minimum of arrival and
    batch id), combined map-side, so a file delivered many times costs no
    more than its number of batches.
    """
    return mark_redeliveries(lines.groupBy("batch_id", "file_name").agg(F.min("received_at").alias("received_at")))


def mark_redeliveries(batches: DataFrame) -> DataFrame:
    """Add ``redelivery`` to rows of one delivery each."""
    firsts = (batches.groupBy(F.col("file_name").alias("_file"))
              .agg(F.min(F.struct("received_at", "batch_id")).alias("_first")))
    joined = batches.join(firsts, F.col("file_name").eqNullSafe(F.col("_file")))
    return joined.select(*batches.columns,
                         (F.col("batch_id") != F.col("_first.batch_id")).alias("redelivery"))

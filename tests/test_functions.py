"""Row rules on small made-up rows, including NULLs and malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    align_customer_number, category_id, country, crm_gender, erp_gender, int_to_date, marital_status,
    null_if_after, product_line, product_number, remove_hyphens, repaired_price, repaired_sales,
    trim_spaces, whole_years,
)

# (sales, quantity, price) -> (repaired sales, repaired price)
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((90, 2, -50), (100, 45)),
    ((101, 2, None), (101, 50)),
    ((100, 2, 0), (0, 50)),
    ((None, 2, -50), (100, None)),
    ((-101, 2, None), (None, -50)),
    ((-100, 2, -50), (100, -50)),
    ((100, 0, None), (100, None)),
    ((100, 0, 50), (0, 50)),
    ((None, 2, None), (None, None)),
    ((100, None, 50), (100, 50)),
    ((100, -2, 50), (-100, 50)),
]


def _one_column(spark, values, dtype, rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_amount_and_price_repair_truth_table(spark):
    rows = [(i, *inp) for i, (inp, _) in enumerate(REPAIRS)]
    df = spark.createDataFrame(rows, "i int, s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(repaired_sales(s, q, p), repaired_price(s, q, p)).collect()]
    assert got == [out for _, out in REPAIRS]


def test_trim_keeps_tabs(spark):
    assert _one_column(spark, [" Ada ", "Bo\t", None, "  "], "string", trim_spaces) == ["Ada", "Bo\t", None, ""]


@pytest.mark.parametrize("rule, values, expected", [
    (marital_status, [" m ", "S", "X", "", None, "Married"], ["Married", "Single", "n/a", "n/a", "n/a", "n/a"]),
    (crm_gender, [" f", "M", "Male", None], ["Female", "Male", "n/a", "n/a"]),
    (product_line, ["R ", "m", "S", "T", None, "X "], ["Road", "Mountain", "Other Sales", "Touring", "n/a", "n/a"]),
    (erp_gender, [" female ", "M", "U", " ", None, "male"], ["Female", "Male", None, None, None, "Male"]),
    (country, ["DE", "de", "US", "USA ", " ", None, " Peru", "France"],
     ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "Peru", "France"]),
])
def test_code_rules(spark, rule, values, expected):
    assert _one_column(spark, values, "string", rule) == expected


def test_key_split(spark):
    keys = ["AB-CD-EF-1234", "AB-CD-EF ", "AB-CD-", None]
    assert _one_column(spark, keys, "string", category_id) == ["AB_CD", "AB_CD", "AB_CD", None]
    assert _one_column(spark, keys, "string", product_number) == ["EF-1234", "EF", "", None]


def test_short_product_key_fails_unless_lenient(spark):
    with pytest.raises(Exception):
        _one_column(spark, ["AB"], "string", product_number)
    assert _one_column(spark, ["AB"], "string", lambda c: product_number(c, "null")) == [None]


def test_customer_number_alignment(spark):
    ids = ["NASAW00000042", "AW00000042", "nasaw42", "XX42", "", None, "NASAW12 "]
    assert _one_column(spark, ids, "string", align_customer_number) == [
        "AW00000042", "AW00000042", "aw42", "XX4", "", None, "AW12 "]
    assert _one_column(spark, ["AW-000-42", None], "string", remove_hyphens) == ["AW00042", None]


def test_integer_dates(spark):
    values = [20120229, 0, 5489, -2013011, 201301011, None]
    assert _one_column(spark, values, "int", int_to_date) == [dt.date(2012, 2, 29), None, None, None, None, None]
    with pytest.raises(Exception):
        _one_column(spark, [20130229], "int", int_to_date)
    assert _one_column(spark, [20130229], "int", lambda c: int_to_date(c, "null")) == [None]


def test_future_dates_and_ages(spark):
    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]
    assert _one_column(spark, days, "date", lambda c: null_if_after(c, dt.date(2025, 1, 1))) == [
        None, dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]
    born = [dt.date(2000, 1, 1), dt.date(2000, 1, 2), dt.date(2004, 2, 29), None]
    assert _one_column(spark, born, "date", lambda c: whole_years(c, dt.date(2025, 1, 1))) == [25, 24, 20, None]

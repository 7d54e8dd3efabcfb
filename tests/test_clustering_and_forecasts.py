"""The clustered fact, the customer forecast and the joined streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import clustered, forecast
from strata.plans.warehouse import warehouse
from tests.conftest import data_dir
from tests.oracle import assert_matches


def test_each_filter_reads_a_part_of_the_blocks(spark, mid_dir):
    w = warehouse(spark, mid_dir)
    stored = clustered.fact_sales_clustered.on(w, block_rows=1200)
    assert stored.exceptAll(w.fact_sales).count() == 0 and stored.count() == w.fact_sales.count()
    report = {r["column"]: r for r in w.table("report", "clustering").read().collect()}
    assert set(report) == set(clustered.FILTERED)
    assert all(r["blocks"] >= 64 and 0 < r["share_read"] <= 0.5 for r in report.values()), report


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_customer_forecast_is_nearer_than_the_year_before(spark, scale):
    w = warehouse(spark, data_dir(scale))
    lines = w.fact_sales.filter("customer_key IS NOT NULL AND order_date < DATE'2025-01-01'")
    before = lines.filter("year(order_date) = 2023").groupBy(F.col("customer_key").alias("c")).agg(F.sum("sales_amount").alias("before"))
    found = forecast.customer_value_forecast(spark, data_dir(scale)).join(before, F.col("customer_key") == F.col("c"), "left").fillna(0, ["before"])
    errors = found.agg(F.sum(F.abs(F.col("expected_2024") - F.col("actual_2024"))).alias("ours"), F.sum(F.abs(F.col("before") - F.col("actual_2024"))).alias("naive"),
                       F.count(F.lit(1)).alias("rows"), F.min(F.least("expected_2024", "expected_2025")).alias("least")).first()
    assert errors["rows"] == lines.select("customer_key").distinct().count() and errors["least"] >= 0
    assert errors["ours"] <= errors["naive"], errors

"""Jobs over overlapping deliveries, the daily run and the newer reports against their SQL."""

import pytest
from pyspark.sql import functions as F

from strata.plans import catchup, reports
from strata.plans.warehouse import warehouse
from tests.conftest import data_dir
from tests.oracle import assert_matches

JOBS = [catchup.dq_delivery_duplicates, catchup.sales_upsert_from_deliveries, catchup.customer_history,
        reports.gross_margin_by_category_month, reports.sales_by_customer_segment_month]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_nearer_than_the_year_before(spark, scale):
    found = reports.sales_forecast_by_category(spark, data_dir(scale)).toPandas()
    assert len(found) == 24 * found["category"].nunique(dropna=False) and (found["forecast"] >= 0).all()
    past = found[found["actual"].notna()]
    error = (past["forecast"] - past["actual"].astype(float)).abs().sum()
    lines = warehouse(spark, data_dir(scale)).fact_sales_enriched
    years = lines.groupBy("category", F.month("order_date").alias("m")).pivot("order_year", [2023, 2024])
    naive = years.agg(F.sum("sales_amount")).fillna(0, ["2023", "2024"]).toPandas()
    assert error <= (naive["2023"] - naive["2024"]).abs().sum()

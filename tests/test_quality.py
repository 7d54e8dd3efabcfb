import pytest

from strata.plans import quality
from strata.plans.sql import statement
from tests.oracle import assert_matches

CHECKS = [
    "dq_customer_duplicates", "dq_unwanted_spaces", "dq_code_values", "dq_invalid_sales_dates",
    "dq_sales_amount_faults", "dq_orphan_fact_rows", "dq_product_dates", "dq_dimension_key_duplicates",
    "dq_products_without_category", "erp_customers_without_crm", "gender_source_conflicts",
    "dq_future_birthdates", "reconcile_layer_counts",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, mid_dir, name):
    df = getattr(quality, name)(spark, mid_dir)
    assert_matches(df, mid_dir, statement(name))

"""Physical plan checks: single-scan silver jobs, broadcast lookups for small
dimensions, pruned fact scans and no Python in any query."""

import pytest
from pyspark.sql import functions as F

from strata.operators import materialize, similar
from strata.operators.changes import table_changes
from strata.plans import clustered, gold, quality, reports
from strata.plans.warehouse import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_are_broadcast_into_the_fact(spark, mid_dir):
    w = warehouse(spark, mid_dir)
    plan = _plan(gold.fact_sales(w.sales, w.dim_products, w.dim_customers, hot=w.hot_keys))
    assert plan.count("BroadcastHashJoin [_join_key_l") == 2
    assert "SortMergeJoin" not in plan


def test_reports_read_only_the_columns_they_use(spark, mid_dir):
    plan = _plan(reports.sales_by_month(spark, mid_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("product_name" not in line and "birthdate" not in line for line in scan)


@pytest.mark.parametrize("name", ["customer_report", "product_report", "cohort_retention", "sales_by_year",
                                  "order_summary", "sales_rollup_category_year", "category_share_of_sales"])
def test_reports_stay_in_the_jvm(spark, mid_dir, name):
    plan = _plan(getattr(reports, name)(spark, mid_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_unique_lookups_fail_on_duplicate_keys(spark):
    # Made-up dimension with one product number held twice.
    products = spark.createDataFrame([(1, "A-1"), (2, "a-1 ")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 10)], "customer_key long, customer_id long")
    sales = spark.createDataFrame([("SO1", "A-1", 10)], "sls_ord_num string, sls_prd_key string, sls_cust_id long")
    with pytest.raises(gold.DuplicateLookupKey):
        gold.fact_sales(sales, products, customers, unique_lookups=True)


def test_lookups_spread_null_keys_and_share_partitioning(spark, mid_dir):
    from strata.plans.warehouse import Warehouse
    w = Warehouse(spark, mid_dir)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = gold.integrated_customers(w.customers, w.demographics, w.locations)
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 2 and all("_join_salt_l" in line for line in joins)
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning(_join_key_l") <= 1


def test_hot_keys_are_a_table_and_not_an_expression(spark, mid_dir):
    w = warehouse(spark, mid_dir)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.fact_sales(w.sales, w.dim_products, w.dim_customers, hot=w.hot_keys)
        assert w.hot_keys[1].shares and "_hot_key" in _plan(fact) and "element_at" not in _plan(fact)
        assert fact.exceptAll(w.fact_sales).count() == 0 and fact.count() == w.fact_sales.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_another_session_reads_the_stored_fact(spark, small_dir):
    from strata.plans.warehouse import Warehouse
    first, later = (Warehouse(spark, small_dir).fact_lines.inputFiles() for _ in range(2))
    assert first == later


def test_customer_matching_broadcasts_no_table(spark, mid_dir, monkeypatch):
    plans = []

    def recorded(df, label):
        plans.append(_plan(df))
        return materialize(df, label)
    for module in (quality, similar):
        monkeypatch.setattr(module, "materialize", recorded)
    plans.append(_plan(quality.erp_customer_match_proposals(spark, mid_dir)))
    assert len(plans) > 10 and not [plan for plan in plans if "Broadcast" in plan]


def test_stored_fact_holds_keys_and_reports_look_up_what_they_use(spark, mid_dir):
    w = warehouse(spark, mid_dir)
    assert not set(w.fact_lines.columns) & {*gold.ENRICHED_PRODUCT, *gold.ENRICHED_CUSTOMER}
    assert "Join" not in _plan(w.fact_with()) and "country" not in _plan(w.fact_with("category"))
    assert w.fact_sales_enriched.columns == gold.ENRICHED_COLUMNS


def test_few_changes_do_not_shuffle_both_versions(spark, mid_dir):
    old = warehouse(spark, mid_dir).fact_sales
    changes = table_changes(old, old.filter("quantity <> 7"), gold.FACT_COLUMNS, [F.col("order_number")])
    assert "BroadcastHashJoin [_h1" in _plan(changes)


def test_clustering_shuffles_no_row_hashes(spark, mid_dir):
    clustered_fact = clustered.cluster(warehouse(spark, mid_dir).fact_sales, clustered.FILTERED, 10_000)
    assert "_hash" not in _plan(clustered_fact)


def test_stored_fact_repeats_natural_keys_only_for_lines_without_a_dimension_row(spark, mid_dir):
    fact = warehouse(spark, mid_dir).fact_lines
    assert fact.columns == [*gold.FACT_COLUMNS, "sls_prd_key", "sls_cust_id"]
    assert fact.filter("product_key IS NOT NULL AND sls_prd_key IS NOT NULL").isEmpty()
    assert fact.filter("customer_key IS NOT NULL AND sls_cust_id IS NOT NULL").isEmpty()
    assert all(".zstd." in file for file in fact.inputFiles())


def test_customer_report_shuffles_no_line_several_times(spark, mid_dir):
    assert "Expand" not in _plan(reports.customer_report(spark, mid_dir))

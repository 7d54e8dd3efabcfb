import datetime as dt

import pytest

from strata.operators.publish import VersionedTable
from strata.schemas import SOURCE_ORDER
from tests.oracle import assert_matches


def test_keys_do_not_depend_on_partitioning(spark, mid_dir):
    from pyspark.sql import functions as F
    from strata.operators import with_dense_key
    from strata.plans.gold import CUSTOMER_COLUMNS, integrated_customers
    from strata.plans.warehouse import Warehouse
    w = Warehouse(spark, mid_dir)
    base = integrated_customers(w.customers, w.demographics, w.locations)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    a = sorted(repr(tuple(r)) for r in with_dense_key(base, "k", order, partitions=3).collect())
    b = sorted(repr(tuple(r)) for r in with_dense_key(base.repartition(11), "k", order, partitions=13).collect())
    assert a == b


def test_column_of_another_type_fails_the_load(spark, small_dir, tmp_path):
    from strata.operators.publish import WrongSchema
    from strata.schemas import SILVER
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([], SILVER["erp_loc_a101"])
    table.publish(rows, schema=SILVER["erp_loc_a101"])
    with pytest.raises(WrongSchema):
        table.publish(rows.withColumn("cntry", rows.cntry.cast("int")), schema=SILVER["erp_loc_a101"])
    assert len(table.versions()) == 1

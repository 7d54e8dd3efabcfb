import pytest
from tests.oracle import assert_matches

JOBS = ["ingest_sales_extract", "ingest_customer_extract", "extract_rejects", "extract_batch_report",
        "late_file_arrivals", "incremental_sales_load", "customer_upsert_from_extract"]


def _split_by_arrival(spark, folder):
    from pyspark.sql import functions as F
    from strata.sources import read_source
    lines = read_source(spark, folder, "extract_lines")
    times = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    cut = times[len(times) // 2]
    return lines, lines.filter(F.col("received_at") <= F.lit(cut)), lines.filter(F.col("received_at") > F.lit(cut))


def test_delivery_spread_over_runs_is_complete(spark, tmp_path):
    from strata.plans.deliveries import IncrementalSalesLoad
    # Made-up order lines: one delivery in two parts, then the same file delivered again.
    def part(batch, numbers):
        return spark.createDataFrame([(batch, "sales_details_20250101_01.csv", n, f"SO{n},P,1,20250101,20250102,20250103,5,1,5\r")
                                      for n in numbers], "batch_id long, file_name string, line_no int, line string").selectExpr(
            "*", f"timestamp_ntz'2025-01-0{batch} 00:00:00' AS received_at")
    loader = IncrementalSalesLoad(spark, str(tmp_path / "load"))
    assert loader.run(part(1, range(1, 5))) == 1
    assert loader.run(part(1, range(3, 10))) == 1
    assert loader.run(part(2, range(1, 10))) == 0
    assert sorted(r.line_no for r in loader.loaded().collect()) == list(range(2, 10))


def test_value_before_two_carriage_returns_is_rejected(spark):
    from strata.sources import deliveries as dv
    # Made-up line with one carriage return too many.
    line = "SO1,P,1,20250101,20250102,20250103,5,1,5\r\r"
    rows = spark.createDataFrame([(1, "sales_details_20250101_01.csv", 2, line)],
                                 "batch_id long, file_name string, line_no int, line string")
    assert [r.reason for r in dv.rejects(rows).collect()] == ["bad_value"]


def test_a_run_reads_the_progress_of_its_own_files_only(spark, tmp_path):
    from strata.plans.deliveries import IncrementalSalesLoad
    # Made-up deliveries of 40 files, one run for each ten of them.
    def files(numbers):
        rows = [(i, f"sales_details_{20250000 + i}_01.csv", 2, "SO1,P,1,20250101,20250102,20250103,5,1,5\r") for i in numbers]
        return spark.createDataFrame(rows, "batch_id long, file_name string, line_no int, line string").selectExpr(
            "*", "timestamp_ntz'2025-01-01 00:00:00' AS received_at")
    loader = IncrementalSalesLoad(spark, str(tmp_path / "load"))
    for begin in range(0, 40, 10):
        assert loader.run(files(range(begin, begin + 10))) == 10
    known = loader._taken(files([7]))
    assert 1 <= known.count() <= 4 and 7 in {r.batch_id for r in known.collect()}
    assert "PartitionFilters: [isnotnull(bucket" in known._jdf.queryExecution().executedPlan().toString()
    assert loader.run(files([7, 41])) == 1

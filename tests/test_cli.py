from strata.__main__ import main


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "sales_by_year", "--sources", small_dir, "--out", out]) == 0
    from strata.plans.reports import sales_by_year
    assert spark.read.parquet(out).count() == sales_by_year(spark, small_dir).count()
    assert main(["run", "no_such_job", "--sources", small_dir, "--out", out]) == 2

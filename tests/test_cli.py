from cellar.__main__ import discover_jobs, main


def test_jobs_are_discovered():
    jobs = discover_jobs()
    assert {"incremental_archive_merge", "cells_put", "search_phrase", "stream_window_join",
            "objects_tier", "udf_scalar"} <= set(jobs)
    assert "merge_into_archive" not in jobs


def test_run_writes_result(spark, small_tables, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "compose_key", "--tables", small_tables, "--out", out]) == 0
    n = spark.read.parquet(f"{small_tables}/city_population.parquet").count()
    assert spark.read.parquet(out).count() == n

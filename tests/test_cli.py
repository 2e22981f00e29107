"""The command line runs a named query and writes its result."""

from __future__ import annotations

from tests.conftest import tables_dir
from wardline.__main__ import available_queries, main


def test_cli_writes_a_query_result(spark, scratch):
    assert "admission_kpis" in available_queries() and "daily_refresh_run" in available_queries()
    out = f"{scratch}/kpis"
    main(["admission_kpis", tables_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["hospital_site", "department_name", "total_admissions",
                               "avg_length_of_stay_days", "active_admissions"]
    assert written.count() > 0

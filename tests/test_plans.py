"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import tables_dir
from wardline import jobs
from wardline.operators import activity
from wardline.sources import tables as T

LAZY_QUERIES = [
    "admission_kpis", "waiting_list_kpis", "patient_demographics", "admission_metrics",
    "waiting_list_pressure", "patient_admission_history", "readmission_rate", "department_pressure",
    "top_pressure_departments", "top_waiting_list_pressure", "admission_spells", "overlapping_stays",
    "daily_bed_occupancy", "patient_activity_summary", "dedup_patients", "admission_change_history",
    "snapshot_diff", "late_change_report", "orphan_references", "primary_key_violations",
    "duplicate_row_counts", "null_counts", "not_null_violations", "max_length_violations",
    "length_of_stay_quantiles", "waiting_days_quantiles", "approx_distinct_patients_by_department",
    "approx_top_diagnoses", "monthly_admissions_by_department", "breach_trend_by_month",
    "readmission_trend_by_month", "dna_rate_by_department", "future_waiting_list", "long_stay_inpatients",
    "admission_stay_flags", "appointment_wait_flags", "readmission_flags", "duplicate_nhs_numbers",
    "department_key_collisions", "top_patients_by_admissions", "appointment_status_summary",
    "readmission_rate_by_diagnosis", "emergency_admission_share", "bed_days_by_department_month",
    "spell_readmission_rate", "bed_occupancy_rate", "patient_flow_between_departments", "follow_up_after_discharge",
    "diagnosis_cooccurrence", "activity_dashboard",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_and_no_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.admissions_by_department_id(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<department_id:bigint,discharge_date:date>" in plan


def test_filters_reach_the_scan(spark):
    plan = plan_text(jobs.future_waiting_list(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(appointment_date), IsNotNull(status), GreaterThan(appointment_date" in plan


def test_department_reports_aggregate_before_joining(spark):
    plan = plan_text(jobs.admission_kpis(spark, tables_dir("sf0.001")))
    tree = plan.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    below = tree[join + 1:]
    # The facts' side of the join starts with their aggregate, not with their scan.
    assert next(line for line in below if "Aggregate" in line or "Scan" in line).count("Aggregate") == 1


@pytest.mark.parametrize("name", ["readmission_flags", "patient_admission_history", "admission_spells"])
def test_sequence_branches_share_one_scan(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet [admission_id") == 1
    assert "Reused" in final


def test_overlapping_stays_are_positioned_once(spark):
    df = jobs.overlapping_stays(spark, tables_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") <= 3 and final.count("Reused") >= 3


def test_days_of_overlapping_stays_are_grouped_once(spark):
    """The days on which stays start and end go to their patients' order as they are, in no further table of one task."""
    tree = plan_text(jobs.overlapping_stays(spark, tables_dir("sf0.001"))).split("\n\n")[0].splitlines()
    union = next(i for i, line in enumerate(tree) if "Union" in line)
    shuffle = max(i for i, line in enumerate(tree[:union]) if "Exchange" in line)
    assert not any("Aggregate" in line for line in tree[shuffle:union])


def groups_only_dealt_rows(df) -> bool:
    """Whether no rows are grouped where they are read, in the memory of the task that reads a whole file."""
    tree = plan_text(df).split("\n\n")[0].splitlines()
    lowest = max(i for i, line in enumerate(tree) if "Aggregate" in line)
    return any("Exchange" in line for line in tree[lowest + 1:])


def test_dashboard_levels_share_the_order_of_rows(spark):
    seen = T.read_table(spark, tables_dir("sf0.001"), "admissions").selectExpr(
        "admission_id AS id", "department_id AS site", "department_id AS department", "admission_date AS month")
    counted = activity._firsts_by_month(seen)
    assert groups_only_dealt_rows(counted)
    assert plan_text(counted).split("\n\n")[0].count("Sort (") <= 3


def test_readmission_rate_shuffles_only_what_it_needs(spark):
    plan = plan_text(jobs.readmission_rate(spark, tables_dir("sf0.001")))
    assert "diagnosis_code" not in plan and "admission_type" not in plan

"""Sketch-based statistics meet their stated error bounds against exact answers."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import tables_dir
from wardline import jobs


def rank_ok(values, v, q, slack=0.01):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and smaller <= (q + slack) * n and at_most >= (q - slack) * n


def exact_groups(spark, root, fact, value_sql):
    t = {n: spark.read.parquet(f"{root}/{n}.parquet").toPandas() for n in ("departments", fact)}
    merged = t[fact].merge(t["departments"], on="department_id")
    merged["_v"] = value_sql(merged)
    merged = merged[merged["_v"].notna()]
    return {k: list(g["_v"].astype(int)) for k, g in merged.groupby(["hospital_site", "department_name"])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_length_of_stay_quantiles(spark, folder):
    root = tables_dir(folder)
    exact = exact_groups(spark, root, "admissions",
                         lambda m: (pd.to_datetime(m.discharge_date) - pd.to_datetime(m.admission_date)).dt.days)
    got = jobs.length_of_stay_quantiles(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.hospital_site, r.department_name)]
        assert r.discharged_admissions == len(values)
        assert rank_ok(values, r.median_length_of_stay_days, 0.5)
        assert rank_ok(values, r.p90_length_of_stay_days, 0.9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_waiting_days_quantiles(spark, folder):
    root = tables_dir(folder)
    exact = exact_groups(spark, root, "appointments", lambda m: m.waiting_days)
    got = jobs.waiting_days_quantiles(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.hospital_site, r.department_name)]
        assert r.appointments_with_wait == len(values)
        for v, q in ((r.p50_waiting_days, 0.5), (r.p90_waiting_days, 0.9), (r.p99_waiting_days, 0.99)):
            assert rank_ok(values, v, q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_patients_within_five_percent(spark, folder):
    root = tables_dir(folder)
    adm = spark.read.parquet(f"{root}/admissions.parquet").toPandas()
    dep = spark.read.parquet(f"{root}/departments.parquet").toPandas()
    merged = adm.merge(dep, on="department_id")
    exact = merged.groupby(["hospital_site", "department_name"]).agg(
        n=("admission_id", "size"), p=("patient_id", "nunique"))
    for r in jobs.approx_distinct_patients_by_department(spark, root).collect():
        row = exact.loc[(r.hospital_site, r.department_name)]
        assert r.total_admissions == row.n
        assert abs(r.distinct_patients - row.p) <= 0.05 * row.p


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_top_diagnoses_bounds(spark, folder):
    root = tables_dir(folder)
    adm = spark.read.parquet(f"{root}/admissions.parquet").toPandas()
    counts = adm.groupby("diagnosis_code").size().sort_values(ascending=False)
    n = len(adm)
    twentieth = counts.iloc[min(19, len(counts) - 1)]
    got = jobs.approx_top_diagnoses(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    listed = {r.diagnosis_code for r in got}
    for r in got:
        assert abs(r.admissions - counts[r.diagnosis_code]) <= 0.001 * n
        assert counts[r.diagnosis_code] >= twentieth - 0.002 * n
    for code, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert code in listed

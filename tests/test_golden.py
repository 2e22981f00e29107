"""Hand-worked results on the small fixture, including row order."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixture_tables import AS_OF, frames
from wardline.operators import kpis, patients as pat, readmissions as readm


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_ages_and_bands(t):
    got = sorted(rows(pat.patient_age_bands(t["patients"], AS_OF)))
    assert got == [(1, 18, "0-18"), (2, 19, "19-40"), (4, 0, None), (5, 65, "41-65"),
                   (6, 66, "66+"), (7, 121, None), (8, 40, "19-40")]


def test_admission_kpis_and_metrics_order(t):
    expected = [("North", "A&E", 4, 4.666667, 1), ("North", "Cardiology", 3, 2.0, 0), ("South", "A&E", 1, None, 1)]
    assert rows(kpis.admission_metrics(t["admissions"], t["departments"])) == expected
    assert sorted(rows(kpis.admission_kpis(t["admissions"], t["departments"])), key=str) == sorted(expected, key=str)


def test_waiting_list_pressure_order(t):
    assert rows(kpis.waiting_list_pressure(t["appointments"], t["departments"])) == [
        ("North", "A&E", 3, 2, 151.0, 200), ("South", "Neurology", 1, 1, 250.0, 250),
        ("North", "Cardiology", 1, 0, 10.0, 10)]


def test_patient_demographics_grid(t):
    got = sorted(rows(pat.patient_demographics(t["patients"], AS_OF)))
    assert got == [
        ("Female", "0-18", 1), ("Female", "19-40", 0), ("Female", "41-65", 1), ("Female", "66+", 0),
        ("Male", "0-18", 0), ("Male", "19-40", 2), ("Male", "41-65", 0), ("Male", "66+", 1),
        ("Unknown", "0-18", 0), ("Unknown", "19-40", 0), ("Unknown", "41-65", 0), ("Unknown", "66+", 0)]


def test_patient_admission_history(t):
    d = dt.date.fromisoformat
    got = rows(readm.patient_admission_history(t["admissions"], t["patients"], t["departments"]))
    assert got == [
        (1, "9990000001", 1, "North", "A&E", d("2023-01-01"), d("2023-01-05"), 1, None, None),
        (1, "9990000001", 2, "North", "Cardiology", d("2023-02-04"), d("2023-02-06"), 2, d("2023-01-05"), 30),
        (1, "9990000001", 3, "North", "A&E", d("2023-03-09"), d("2023-03-19"), 3, d("2023-02-06"), 31),
        (1, "9990000001", 4, "North", "A&E", d("2023-03-15"), None, 4, d("2023-03-19"), -4),
        (1, "9990000001", 5, "North", "Cardiology", d("2023-03-20"), d("2023-03-21"), 5, None, None),
        (2, "9990000002", 7, "North", "A&E", d("2023-05-10"), d("2023-05-10"), 1, None, None),
        (2, "9990000002", 8, "South", "A&E", d("2023-05-10"), None, 2, d("2023-05-10"), 0)]


def test_readmission_rate(t):
    assert rows(readm.readmission_rate(t["admissions"], t["departments"])) == [
        ("South", "A&E", 1, 1, 100.0), ("North", "Cardiology", 3, 1, 33.333333), ("North", "A&E", 4, 0, 0.0)]


def test_department_pressure(t):
    got = rows(kpis.department_pressure(t["departments"], t["admissions"], t["appointments"]))
    assert got == [
        ("North", "A&E", 1, 0, 1, 1, 200.0, 21.5),
        ("North", "A&E", 3, 1, 2, 1, 126.5, 16.15),
        ("North", "Cardiology", 3, 0, 1, 0, 10.0, 1.0),
        ("South", "A&E", 1, 1, None, None, None, None),
        ("South", "Neurology", None, None, 1, 1, 250.0, None)]


def test_top_pressure_departments_ranks(t):
    got = rows(kpis.top_pressure_departments(t["departments"], t["admissions"], t["appointments"], n=2))
    assert [r[0] for r in got] == [1, 2]
    assert got[0][1:3] == ("North", "A&E") and got[0][-1] == 21.5


def test_dedup_patients_is_idempotent(t):
    once = pat.dedup_patients(t["patients"])
    twice = pat.dedup_patients(once)
    assert sorted(rows(once)) == sorted(rows(twice))
    assert sorted(r[0] for r in rows(once)) == [1, 2, 4, 5, 6, 7, 8]

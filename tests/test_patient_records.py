"""Record linkage, k-anonymous releases and stored quantile summaries.  All people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.conftest import tables_dir
from wardline import jobs, schemas
from wardline.operators import anonymity, linkage
from wardline.plans import waiting_summaries
from wardline.sources import tables


def people(spark, rows):
    return spark.createDataFrame(rows, schemas.PATIENTS)


def made_up_patients(n=3000):
    rng = random.Random(5)
    day = dt.date(1940, 1, 1)
    return [(i, str(i), rng.choice(["Male", "Female"]), day + dt.timedelta(rng.randrange(25000)),
             f"AB{rng.randrange(90)} {rng.randrange(9)}XY") for i in range(1, n)]


def test_second_registrations_are_found(spark):
    rows = made_up_patients()
    again = []
    for i, _, gender, born, postcode in rows[::30]:
        deviation = [("Unknown", born, postcode), (gender, born + dt.timedelta(1), postcode), (gender, born, postcode.lower().replace(" ", ""))]
        again.append((-i, f"new {i}", *deviation[i // 30 % 3]))
    found = linkage.probable_same_patient(people(spark, rows + again)).collect()
    pairs = {(r.patient_id_a, r.patient_id_b) for r in found}
    assert len(pairs) == len(found)
    assert {(a[0], -a[0]) for a in again} <= pairs
    assert len(pairs) <= 1.1 * len(again)
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_common_values_and_gaps_make_no_pairs(spark):
    """One postcode and birth date that many share says nothing; neither does a missing postcode."""
    day = dt.date(1900, 1, 1)
    rows = [(i, str(i), "Male", day, "ZZ1 1ZZ") for i in range(10_000, 10_500)]
    rows += [(1, "a", "Male", dt.date(1950, 2, 3), None), (2, "b", "Male", dt.date(1950, 2, 3), None), (3, "c", None, dt.date(1951, 1, 1), "")]
    assert linkage.probable_same_patient(people(spark, made_up_patients() + rows)).where("patient_id_a >= 10000 or patient_id_a < 4").isEmpty()
    assert linkage.probable_same_patient(people(spark, [])).count() == 0


@pytest.mark.parametrize("task_combinations", [50_000, 61])
def test_released_combinations_are_shared_and_as_fine_as_possible(spark, task_combinations):
    k, patients = 10, tables.patients(spark, tables_dir("odd"))
    released = anonymity.k_anonymous_release(patients, tables.admissions(spark, tables_dir("odd")), k, task_combinations).collect()
    kept = {}
    for p in patients.collect():
        record = (p.patient_id, p.date_of_birth, p.gender, p.postcode or "")
        kept[p.nhs_number] = min(kept.get(p.nhs_number, record), record)
    boxes = Counter(tuple(r)[:6] for r in released)
    inside = defaultdict(list)
    for _, *values in kept.values():
        fits = [b for b in boxes if all(b[2 * i] <= values[i] <= b[2 * i + 1] for i in range(3))]
        assert len(fits) == 1
        inside[fits[0]].append(values)
    assert len(released) == len(kept)
    for box, n in boxes.items():
        assert len(inside[box]) == n >= k
        for column in range(3):
            values = sorted(v[column] for v in inside[box])
            assert not any(values[i - 1] < values[i] for i in range(k, n - k + 1))


def test_too_few_patients_are_not_released(spark):
    rows = [(i, str(i), "Male", dt.date(1950, 1, i), None) for i in range(1, 10)]
    stays = spark.createDataFrame([(5, 1, 1, None, None, None, None), (5, 1, 2, None, None, None, None)], schemas.ADMISSIONS)
    assert anonymity.k_anonymous_release(people(spark, rows), stays).count() == 0
    row = anonymity.k_anonymous_release(people(spark, rows), stays, 9).orderBy("admissions", ascending=False).first()
    assert tuple(row) == (dt.date(1950, 1, 1), dt.date(1950, 1, 9), "Male", "Male", "", "", 1)


def test_missing_values_and_repeated_numbers_are_released_once(spark):
    day = dt.date(1950, 1, 1)
    rows = [(None, "a", None, day, None), (1, "a", "Male", day, "AB1"), (2, "b", "", day, None), (3, None, None, day, ""),
            (4, None, "Male", day, "AB1"), (5, "c", None, day, ""), (6, "d", None, None, "AB1")]
    stays = spark.createDataFrame([(n, p, 1, None, None, None, None) for n, p in ((1, None), (2, 1), (3, 3), (4, 3), (4, 3), (None, 5), (6, 6))],
                                  schemas.ADMISSIONS)
    released = anonymity.k_anonymous_release(people(spark, rows), stays, 2).collect()
    assert sorted(tuple(r) for r in released) == [(day, day, "", "", "", "", n) for n in (0, 0, 0, 2)]


def test_large_boxes_are_cut_without_shuffling_their_rows(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the patients were read from a large table
    try:
        stays = spark.createDataFrame([], schemas.ADMISSIONS)
        assert anonymity.k_anonymous_release(people(spark, made_up_patients()), stays, 10, 1000).count() == 2999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    cuts = [p for p in plans if "box" in p and "Join" in p]
    assert len(cuts) >= 2 and not any("SortMergeJoin" in p for p in cuts)


def test_quantiles_of_any_period_from_stored_months(spark, scratch):
    root = tables_dir("sf0.01")
    departments = {d.department_id: (d.hospital_site, d.department_name) for d in tables.departments(spark, root).collect()}
    waits = defaultdict(list)
    for a in tables.appointments(spark, root).collect():
        if a.waiting_days is not None and a.department_id in departments:
            day = a.appointment_date
            for start, months in ((day.month, 1), ((day.month - 1) // 3 * 3 + 1, 3), (1, 12)):
                waits[(*departments[a.department_id], dt.date(day.year, start, 1), months)].append(a.waiting_days)
    found = jobs.waiting_quantiles_any_period(spark, root).collect()
    assert {tuple(r)[:4] for r in found} == set(waits)
    for r in found:
        values = sorted(waits[tuple(r)[:4]])
        n = len(values)
        assert r.appointments_with_wait == n
        for q, v in ((0.5, r.median_waiting_days), (0.9, r.p90_waiting_days)):
            assert v in values and bisect_left(values, v) <= (q + 0.01) * n and bisect_right(values, v) >= (q - 0.01) * n


def test_one_span_reads_only_stored_summaries(spark, scratch):
    root = tables_dir("sf0.001")
    waiting_summaries.store_monthly_waits(tables.appointments(spark, root), tables.departments(spark, root), f"{scratch}/waits")
    answer = waiting_summaries.waiting_quantiles_between(spark, f"{scratch}/waits", "2024-11-01", "2025-02-10")
    assert answer.count() > 0 and all("/waits/" in name for name in answer.inputFiles())
    assert {r.period_start for r in answer.collect()} == {dt.date(2024, 11, 1)}

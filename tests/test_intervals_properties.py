"""Spells, overlapping pairs and bed census agree with direct Python versions on random stays."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardline import schemas
from wardline.operators import intervals

BASE = dt.date(2024, 1, 1)

# Made-up stays: few patients and ids so repeats, ties, reversed and open stays all occur.
stay = st.tuples(
    st.integers(1, 12),            # admission_id
    st.integers(1, 3),             # patient_id
    st.integers(1, 2),             # department_id
    st.integers(0, 20),            # admission day offset
    st.one_of(st.none(), st.integers(-3, 12)),  # stay length, None = open
)


def to_rows(stays):
    rows = []
    for adm_id, patient, dept, start, length in stays:
        s = BASE + dt.timedelta(days=start)
        e = None if length is None else s + dt.timedelta(days=length)
        rows.append((adm_id, patient, dept, s, e, "Emergency", "K23"))
    return rows


def brute_overlaps(rows):
    far = dt.date(9999, 12, 31)
    found = set()
    for a in rows:
        for b in rows:
            if a[1] != b[1] or a[0] >= b[0]:
                continue
            ea, eb = a[4] or far, b[4] or far
            if ea > a[3] and eb > b[3] and a[3] < eb and b[3] < ea:
                found.add((a[1], a[0], b[0]))
    return found


def brute_spells(rows):
    far = dt.date(9999, 12, 31)
    out = []
    distinct = sorted(set(rows), key=lambda r: (r[1], r[3], r[0], r[4] is None, r[4] or BASE, r[2]))
    by_patient = {}
    for r in distinct:
        by_patient.setdefault(r[1], []).append(r)
    for patient, rs in by_patient.items():
        spells, current, latest = [], [], None
        for r in rs:
            if current and r[3] <= latest:
                current.append(r)
                latest = max(latest, r[4] or far)
            else:
                if current:
                    spells.append(current)
                current, latest = [r], r[4] or far
        spells.append(current)
        for sp in spells:
            end = None if any(r[4] is None for r in sp) else max(r[4] for r in sp)
            out.append((patient, sp[0][3], end, len({r[0] for r in sp}), sp[0][0]))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=25))
def test_overlaps_and_spells(spark, stays):
    rows = to_rows(stays)
    df = spark.createDataFrame(rows, schemas.ADMISSIONS)
    got = {tuple(r) for r in intervals.overlapping_stays(df).collect()}
    assert got == brute_overlaps(rows)
    spells = sorted((tuple(r) for r in intervals.admission_spells(df).collect()), key=str)
    assert spells == brute_spells(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=25))
def test_bed_census(spark, stays):
    rows = to_rows(stays)
    df = spark.createDataFrame(rows, schemas.ADMISSIONS)
    deps = spark.createDataFrame([(1, "S", "A", "x"), (2, "S", "B", "y"), (3, "T", "C", "z")], schemas.DEPARTMENTS)
    lo, hi = BASE + dt.timedelta(days=2), BASE + dt.timedelta(days=25)
    got = {(r.department_id, r.census_date): r.occupied_beds
           for r in intervals.daily_bed_occupancy(df, deps, lo, hi).collect()}
    assert len(got) == 3 * 24
    for (dept, day), n in got.items():
        ids = {r[0] for r in rows if r[2] == dept and r[3] <= day and (r[4] is None or r[4] > day)}
        assert n == len(ids)

"""Results worked out by hand for the change feed, the quality checks and the new reports.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import tables_dir
from tests.fixture_tables import ADMISSIONS, APPOINTMENTS, DEPARTMENTS, PATIENTS, d
from wardline import jobs, schemas
from wardline.operators import activity, intervals, kpi_history, pathways, readmissions, survival
from wardline.plans import layers, release
from wardline.sources import files


@pytest.fixture(scope="module")
def t(spark):
    rows = {"departments": DEPARTMENTS, "patients": PATIENTS, "admissions": ADMISSIONS, "appointments": APPOINTMENTS}
    return {name: spark.createDataFrame(rows[name], schemas.SOURCE_TABLES[name]) for name in rows}


def at(day, hour=0, second=0):
    return dt.datetime(2025, 4, day, hour, 0, second)


FEED = [
    # change 1 arrives twice, change 2 is late by an hour and a second, change 3 by exactly an hour
    (1, 1, "UPDATE", at(1, 9), at(1, 9, 5), 1, 1, d("2023-01-01"), d("2023-01-09"), "Emergency", "I10"),
    (1, 1, "UPDATE", at(1, 9), at(2, 9), 1, 1, d("2023-01-01"), d("2023-01-09"), "Emergency", "I10"),
    (2, 2, "DELETE", at(1, 10), at(1, 11, 1), None, None, None, None, None, None),
    (3, 50, "INSERT", at(3, 8), at(3, 9), 8, 2, d("2025-04-03"), None, "Elective", "K1"),
    (4, 50, "UPDATE", at(3, 12), at(3, 12), 8, 3, d("2025-04-03"), None, "Elective", "K1"),
    # the same instant as change 4 but a higher id, so it is the later one
    (5, 50, "UPDATE", at(3, 12), at(3, 12), 8, 3, d("2025-04-03"), d("2025-04-05"), "Elective", "K1"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, schemas.ADMISSION_CHANGES)


def test_validation_report(spark, t, scratch):
    odd = [(20, "NA", "na", None, ""), (20, "NA", "na", None, None), (21, "null", "n/a", d("2000-01-01"), " ")]
    patients = spark.createDataFrame(odd, schemas.PATIENTS)
    layers.extract_source_to_raw(spark, {**t, "patients": patients}, scratch, "2025-03-31")
    report = {r.table_name: r for r in layers.raw_extract_validation_report(spark, scratch, "2025-03-31", f"{scratch}/report").collect()}
    row = report["patients"]
    assert (row.row_count, row.column_count, row.duplicate_rows, row.total_null_values) == (3, 5, 1, 8)
    assert (row.nulls_nhs_number, row.nulls_gender, row.nulls_date_of_birth, row.nulls_postcode) == (3, 1, 2, 2)
    assert row.nulls_admission_id is None and report["admissions"].nulls_discharge_date == 2


def test_inferred_types(spark, t, scratch):
    files.land_raw_snapshot(t["patients"], scratch, "patients", "2025-03-31")
    inferred = files.csv_scan(spark, files.snapshot_path(scratch, "patients", "2025-03-31"))
    assert dict(inferred.dtypes) == {"patient_id": "int", "nhs_number": "bigint", "gender": "string", "date_of_birth": "date",
                                     "postcode": "string"}


def test_spells_between_departments(spark, t):
    """Patient 1: three single stays, then an open stay that the last one joins in another department."""
    flow = {tuple(r) for r in intervals.patient_flow_between_departments(t["admissions"]).collect()}
    assert flow == {(1, 2, 1, 1), (5, 3, 1, 1)}
    rate = {(r.hospital_site, r.department_name): (r.total_spells, r.readmissions_30_day)
            for r in readmissions.spell_readmission_rate(t["admissions"], t["departments"]).collect()}
    assert rate == {("North", "A&E"): (3, 1), ("North", "Cardiology"): (2, 1)}


def test_follow_up(spark, t):
    visits = spark.createDataFrame([(1, 1, 1, d("2023-01-05"), "Completed", 1), (3, 1, 1, d("2023-01-07"), "Completed", 1),
                                    (2, 1, 9, d("2023-01-07"), "Completed", 1), (4, 1, 1, d("2023-01-06"), "completed", 1),
                                    (5, 77, 1, d("2023-07-04"), "Completed", 1)], schemas.APPOINTMENTS)
    found = {r.admission_id: (r.follow_up_appointment_id, r.days_to_follow_up)
             for r in activity.follow_up_after_discharge(t["admissions"], visits).collect()}
    assert found == {1: (2, 2), 2: (None, None), 3: (None, None), 5: (None, None), 6: (None, None), 7: (None, None), 9: (None, None)}


def test_bed_capacity_follows_wards(spark, t):
    wards = spark.createDataFrame([(1, 1, 4, d("2023-01-01"), None), (2, 1, 6, d("2023-01-03"), d("2023-01-05")),
                                   (3, 1, 9, d("2023-01-04"), d("2023-01-02")), (4, 1, None, d("2022-01-01"), None)],
                                  "ward_id long, department_id long, beds int, opened_on date, closed_on date")
    found = intervals.bed_occupancy_rate(t["admissions"], t["departments"], wards, "2023-01-02", "2023-01-05").collect()
    assert sorted((r.census_date.day, r.occupied_beds, r.bed_capacity, r.occupancy_percent) for r in found if r.department_id == 1) == [
        (2, 1, 4, 25.0), (3, 1, 10, 10.0), (4, 1, 10, 10.0), (5, 0, 4, 0.0)]
    assert all(r.occupancy_percent is None for r in found if r.department_id == 2)


def test_kpi_history_by_day(t, feed):
    history = kpi_history.replay_daily_admission_kpis(t["admissions"], feed, t["departments"]).collect()
    found = {(r.kpi_date.day, r.hospital_site, r.department_name): (r.total_admissions, r.avg_length_of_stay_days, r.active_admissions)
             for r in history}
    # Site North, A&E: stays of 8 (after the change), 10 and 0 days and an open one.
    assert found[1, "North", "A&E"] == found[2, "North", "A&E"] == (4, 6.0, 1)
    assert found[1, "North", "Cardiology"] == (2, 2.0, 0)  # admission 2 is deleted on the first day
    assert found[2, "South", "A&E"] == (1, None, 1) and found[3, "South", "A&E"] == (2, 2.0, 1)
    assert {day for day, *_ in found} == {1, 2, 3}


def test_dated_snapshots_are_packed(spark, t, scratch):
    path = files.land_raw_snapshot(t["admissions"], scratch, "admissions", "2025-03-31")
    names = files.child_names(spark, path, folders=False)
    assert all(name.endswith(".csv.gz") for name in names if name.startswith("part-"))
    assert files.read_raw_snapshot(spark, scratch, "admissions", "2025-03-31", schemas.ADMISSIONS).count() == len(ADMISSIONS)


def test_release_links_tables_without_identifiers(spark, t, scratch):
    released = release.pseudonymised_release(t["patients"], t["admissions"], t["appointments"], f"{scratch}/a", b"one")
    # Keys are long and all different, so only a codec that packs their digits makes the tables smaller.
    assert any(".zstd." in name for name in files.child_names(spark, f"{scratch}/a/admissions", folders=False))
    again = release.pseudonymised_release(t["patients"], t["admissions"], t["appointments"], f"{scratch}/b", b"one")
    other = release.pseudonymised_release(t["patients"], t["admissions"], t["appointments"], f"{scratch}/c", b"two")
    keys = [{r.patient_key for r in table.collect()} for table in (released, again, other)]
    assert keys[0] == keys[1] and not keys[0] & keys[2] and len(keys[0]) == 3
    people = files.parquet_scan(spark, f"{scratch}/a", "patients")
    assert people.columns == ["patient_key", "gender", "birth_year"]
    assert len(keys[0] - {r.patient_key for r in people.collect()}) == 1  # patient 77 has no record
    visits = files.parquet_scan(spark, f"{scratch}/a", "appointments")
    assert {r.patient_key for r in visits.collect()} <= {r.patient_key for r in people.collect()} | keys[0]
    assert "b'one'" not in released._jdf.queryExecution().toString()


def test_single_table_copy_replaces_itself_only(spark, t, scratch):
    layers.extract_source_to_raw(spark, t, scratch, "2025-03-31")
    for _ in range(2):
        assert layers.copy_patients_to_raw(t["patients"], scratch).count() == len(PATIENTS)
    assert files.snapshot_dates(spark, scratch, "patients") == ["2025-03-31"]
    assert files.child_names(spark, f"{scratch}/adf_extract") == ["patients.csv"]


def test_default_report_day(spark):
    root = tables_dir("sf0.001")
    found = {r.query_name: (r.as_of, r.row_count) for r in jobs.report_day_default(spark, root).collect()}
    assert len(found) == 6
    for name, (as_of, rows) in found.items():
        assert as_of == dt.date(2025, 3, 31) and getattr(jobs, name)(spark, root, as_of="2025-03-31").count() == rows


def test_an_emergency_after_two_missed_appointments(spark):
    stays = [(1, 1, 1, d("2024-01-01"), d("2024-01-05"), "Emergency", "I10"), (2, 1, 1, d("2024-01-05"), d("2024-01-09"), "Elective", "I10"),
             (3, 1, 1, d("2024-02-01"), d("2024-02-02"), "Elective", "I10"), (4, 1, 1, d("2024-03-01"), d("2024-03-04"), "Emergency", "I10"),
             (5, 1, 1, d("2024-04-01"), None, "Emergency", "I10"), (6, 2, 1, d("2024-01-01"), d("2024-01-05"), "emergency", "I10"),
             (7, 2, 1, d("2024-03-01"), d("2024-03-04"), "Emergency", "I10")]
    missed = [(1, 1, 1, d("2024-01-09"), "DNA", 1), (2, 1, 1, d("2024-01-20"), "DNA", 1), (2, 1, 1, d("2024-01-20"), "DNA", 1),
              (3, 1, 1, d("2024-02-01"), "DNA", 1), (4, 1, 1, d("2024-02-20"), "DNA", 1), (5, 1, 1, d("2024-03-10"), "DNA", 1),
              (6, 1, 1, d("2024-03-11"), "Completed", 1), (7, 2, 1, d("2024-02-01"), "DNA", 1), (8, 2, 1, d("2024-02-02"), "DNA", 1)]
    found = pathways.care_pathway_matches(spark.createDataFrame(stays, schemas.ADMISSIONS), spark.createDataFrame(missed, schemas.APPOINTMENTS))
    assert [tuple(r) for r in found.collect()] == [
        (1, d("2024-01-01"), d("2024-01-09"), d("2024-01-20"), d("2024-02-01"), d("2024-03-01"))]


def test_survival_counts_open_stays_as_running(spark, t):
    """Stays of 1, 2 and 2 days, one open for 2 days, one discharged after the report day."""
    day = d("2024-05-10")
    stays = [(1, d("2024-05-01"), d("2024-05-02")), (2, d("2024-05-01"), d("2024-05-03")), (3, d("2024-05-01"), d("2024-05-03")),
             (4, d("2024-05-08"), None), (5, d("2024-05-07"), d("2024-05-20")), (6, d("2024-05-11"), None), (7, d("2024-05-05"), d("2024-05-01"))]
    rows = [(i, i, 1, a, b, "Elective", "K1") for i, a, b in stays]
    found = survival.length_of_stay_survival(spark.createDataFrame(rows, schemas.ADMISSIONS), t["departments"], day).orderBy("stay_days").collect()
    assert [(r.stay_days, r.at_risk, r.discharged, round(r.share_still_in, 9), r.median_stay_days) for r in found] == [
        (1, 5, 1, 0.8, 2), (2, 4, 2, 0.4, 2)]


def test_empty_secret_is_refused(spark, t, scratch):
    with pytest.raises(ValueError):
        release.pseudonymised_release(t["patients"], t["admissions"], t["appointments"], scratch, b"")

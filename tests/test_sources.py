"""CSV snapshots round-trip exactly, reruns replace only their own date, bad values fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.conftest import tables_dir
from tests.reference_sql import as_multiset
from wardline import schemas
from wardline.sources import files, tables


def test_snapshot_round_trip_keeps_text_exactly(spark, scratch):
    root = tables_dir("odd")
    patients = tables.patients(spark, root)
    files.land_raw_snapshot(patients, scratch, "patients", "2025-03-31")
    back = files.read_raw_snapshot(spark, scratch, "patients", "2025-03-31", schemas.PATIENTS)
    expected = files.empty_text_as_null(patients)
    assert as_multiset(back.collect()) == as_multiset(expected.collect())


def test_awkward_text_survives(spark, scratch):
    # Made-up values with commas, quotes, line breaks and edge spaces.
    rows = [(1, " North, \"Old\" wing ", "A&E\nannex", "x "), (2, "South", "", None)]
    df = spark.createDataFrame(rows, schemas.DEPARTMENTS)
    files.land_raw_snapshot(df, scratch, "departments", "2025-01-01")
    back = files.read_raw_snapshot(spark, scratch, "departments", "2025-01-01", schemas.DEPARTMENTS)
    assert sorted(back.collect()) == sorted([(1, " North, \"Old\" wing ", "A&E\nannex", "x "),
                                             (2, "South", None, None)])


def test_same_day_rerun_replaces_only_that_day(spark, scratch):
    deps = tables.departments(spark, tables_dir("sf0.001"))
    files.land_raw_snapshot(deps, scratch, "departments", "2025-03-30")
    files.land_raw_snapshot(deps, scratch, "departments", "2025-03-31")
    files.land_raw_snapshot(deps.limit(3), scratch, "departments", "2025-03-31")
    assert files.snapshot_dates(spark, scratch, "departments") == ["2025-03-30", "2025-03-31"]
    day = files.read_raw_snapshot(spark, scratch, "departments", dt.date(2025, 3, 31), schemas.DEPARTMENTS)
    earlier = files.read_raw_snapshot(spark, scratch, "departments", "2025-03-30", schemas.DEPARTMENTS)
    assert day.count() == 3 and earlier.count() == deps.count()


def test_malformed_date_fails_the_parse(spark):
    columns = [f.name for f in schemas.ADMISSIONS.fields]
    # Made-up extract rows; the second has an impossible date.
    good = spark.createDataFrame([("1", "2", "3", "2024-02-29", "", "Emergency", "K23")], columns)
    parsed = files.parse_text_extract(good, schemas.ADMISSIONS).collect()
    assert parsed[0].admission_date == dt.date(2024, 2, 29) and parsed[0].discharge_date is None
    for bad_date in ("2023-02-29", "2024-1-05", "31/01/2024"):
        bad = spark.createDataFrame([("1", "2", "3", bad_date, "", "Emergency", "K23")], columns)
        with pytest.raises((PySparkException, Py4JJavaError)):
            files.parse_text_extract(bad, schemas.ADMISSIONS).collect()


def test_declared_schema_read_fails_on_bad_value(spark, scratch):
    # Made-up raw file with a non-numeric id.
    bad = spark.createDataFrame([("x1", "Site", "Name", "Spec")], "a string, b string, c string, d string")
    bad.toDF(*[f.name for f in schemas.DEPARTMENTS.fields]).write.options(**files.CSV_WRITE_OPTIONS) \
        .csv(files.snapshot_path(scratch, "departments", "2025-01-01"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.read_raw_snapshot(spark, scratch, "departments", "2025-01-01", schemas.DEPARTMENTS).collect()

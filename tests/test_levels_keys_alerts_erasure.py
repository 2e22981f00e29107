"""Change points, discovered keys, overdue alerts and erasure against plain Python versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pytest

from tests.fixture_tables import ADMISSIONS, APPOINTMENTS, DEPARTMENTS, PATIENTS
from tests.reference_sql import as_multiset
from wardline import schemas
from wardline.operators import change_points
from wardline.plans import erasure, layers
from wardline.sources import files
from wardline.streaming import overdue

DAY = dt.date(2025, 3, 31)


def cheapest_by_trying_all(months: list[list[int]]) -> float:
    def distance(waits):
        return sum((w - sum(waits) / len(waits)) ** 2 for w in waits)

    rows = [w for month in months for w in month]
    per_shift = distance(rows) / len(rows) * math.log(len(rows))
    costs = []
    for n in range(len(months)):
        for cuts in combinations(range(1, len(months)), n):
            bounds = [0, *cuts, len(months)]
            costs.append(n * per_shift + sum(distance([w for m in months[a:b] for w in m]) for a, b in zip(bounds, bounds[1:])))
    return min(costs)


@pytest.mark.parametrize("months, expected", [
    ([[10, 12], [11, 9], [90, 95], [93, 91], [92]], [(0, 2), (2, 5)]),
    ([[5], [5, 5], [5]], [(0, 3)]),
    ([[7]], [(0, 1)]),
    ([[1, 2], [50, 51], [1, 3], [2, 2], [80, 70]], None),
])
def test_periods_are_the_cheapest_of_all(months, expected):
    sums = [(len(m), sum(m), sum(w * w for w in m)) for m in months]
    found = change_points.best_periods(sums)
    assert expected is None or found == expected
    rows = [w for month in months for w in month]
    mean = sum(rows) / len(rows)
    cost = (len(found) - 1) * sum((w - mean) ** 2 for w in rows) / len(rows) * math.log(len(rows))
    for a, b in found:
        waits = [w for m in months[a:b] for w in m]
        cost += sum((w - sum(waits) / len(waits)) ** 2 for w in waits)
    assert cost == pytest.approx(cheapest_by_trying_all(months))


def test_planted_shift_of_a_department(spark):
    rows = [(i, i, 1, dt.date(2024, 1 + i % 6, 3), "Completed", (40 if i % 6 < 4 else 120) + i % 5) for i in range(120)]
    rows += [(900, 1, 1, dt.date(2024, 2, 1), "DNA", None), (901, 1, 999, dt.date(2024, 2, 1), "DNA", 500)]
    found = change_points.waiting_change_points(spark.createDataFrame(rows, schemas.APPOINTMENTS),
                                                spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS)).orderBy("first_month").collect()
    assert [(r.first_month, r.last_month, r.appointments) for r in found] == [
        (dt.date(2024, 1, 1), dt.date(2024, 4, 1), 80), (dt.date(2024, 5, 1), dt.date(2024, 6, 1), 40)]


def determinants_by_comparing_rows(names, rows):
    rows, found = set(rows), set()
    for dependent in [*range(len(names)), None]:
        holding = []
        for n in range(len(names) + 1):
            for columns in combinations([c for c in range(len(names)) if c != dependent], n):
                values = {(tuple(r[c] for c in columns), r if dependent is None else r[dependent]) for r in rows}
                if len(values) == len({v[0] for v in values}) and not any(set(h) < set(columns) for h in holding):
                    holding.append(columns)
        found |= {(tuple(names[c] for c in h), "*" if dependent is None else names[dependent]) for h in holding}
    return found


def at(day, hour=9):
    return dt.datetime(2025, 4, day, hour)


def change(change_id, admission_id, received, op="UPDATE", discharge=None, changed=None):
    return (change_id, admission_id, op, changed or received, received, 7, 1, DAY, discharge, "Elective", "K1")


def test_overdue_stays_are_reported_once_also_after_a_restart(spark, scratch):
    first = [change(1, 1, at(1)), change(2, 2, at(1)), change(3, 3, at(1), discharge=DAY), change(4, 4, at(1)), change(5, 5, at(1)),
             change(6, 5, at(2), op="DELETE"), change(7, 9, at(8))]
    # Stay 1 has news exactly seven days later, stay 2 an hour too late; stay 4 only has its first message again.
    second = [change(8, 1, at(8)), change(9, 2, at(8, 10)), change(4, 4, at(8, 8), changed=at(1)), change(10, 9, at(16))]

    def deliver(rows):
        spark.createDataFrame(rows, schemas.ADMISSION_CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        found = overdue.stream_overdue_discharge_alerts(spark, f"{scratch}/feed", f"{scratch}/alerts", f"{scratch}/_checkpoint")
        return sorted((r.admission_id, r.alert_at) for r in found.collect())

    early = [change(8, 1, at(8))]
    assert deliver(first[:-1]) == []
    assert deliver(early + first[-1:]) == [(2, at(8)), (4, at(8))]
    expected = [(1, at(15)), (2, at(8)), (2, at(15, 10)), (4, at(8)), (9, at(15))]
    assert deliver(second) == expected
    assert deliver([change(11, 9, at(17))]) == expected
    # No state is kept stay by stay: each batch works on all of its changes together.
    assert not files.path_exists(spark, f"{scratch}/_checkpoint/state")


def test_erased_patients_leave_every_layer(spark, scratch):
    source = {name: spark.createDataFrame(rows, schemas.SOURCE_TABLES[name]) for name, rows in (
        ("departments", DEPARTMENTS), ("patients", PATIENTS), ("admissions", ADMISSIONS), ("appointments", APPOINTMENTS))}
    roots = [f"{scratch}/{layer}" for layer in ("raw", "bronze", "silver", "gold")]
    raw, bronze, silver, gold = roots
    layers.extract_source_to_raw(spark, source, raw, "2025-03-30")
    layers.extract_source_to_raw(spark, source, raw, DAY)
    layers.copy_patients_to_raw(source["patients"], raw)
    layers.raw_to_bronze(spark, raw, bronze, DAY)
    layers.bronze_to_silver(spark, bronze, silver, DAY)
    layers.silver_to_gold(spark, silver, gold, DAY)
    erased = PATIENTS[0][0]
    requests = spark.createDataFrame([(erased,)], "patient_id long")

    # An earlier erasure stopped while it wrote this extract.
    path = files.snapshot_path(raw, "patients", DAY)
    columns = source["patients"].columns
    files.csv_text_scan(spark, path, columns).write.parquet(f"{raw}/patients/_remaining_load_date={DAY}")
    source["patients"].limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)

    counts = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erasure.erase_patients(spark, requests, *roots, DAY).collect()}
    stays = sum(row[1] == erased for row in ADMISSIONS)
    assert stays and counts["bronze", "admissions"] == (len(ADMISSIONS), len(ADMISSIONS) - stays)
    assert counts["raw", "admissions"] == (2 * len(ADMISSIONS), 2 * (len(ADMISSIONS) - stays))
    assert len(counts) == 15 and counts["raw", "departments"] == (2 * len(DEPARTMENTS),) * 2
    for table in ("patients", "admissions", "appointments"):
        left = source[table].where(source[table]["patient_id"] != erased)
        assert as_multiset(files.parquet_scan(spark, bronze, table).collect()) == as_multiset(left.collect())
        assert as_multiset(files.read_raw_snapshot(spark, raw, table, DAY, schemas.SOURCE_TABLES[table]).collect()) == as_multiset(
            files.empty_text_as_null(left).collect())
    bronze_left = {t: files.parquet_scan(spark, bronze, t) for t in layers.SILVER_TABLES}
    for table, rows in layers.gold_tables(layers.silver_tables(bronze_left, DAY), DAY).items():
        assert as_multiset(files.parquet_scan(spark, gold, table).collect()) == as_multiset(rows.collect())
    again = erasure.erase_patients(spark, requests, *roots, DAY)
    assert all(r.rows_before == r.rows_after for r in again.collect())
    names = files.child_names(spark, path, folders=False)
    assert all(name.endswith(".csv.gz") for name in names if name.startswith("part-"))


def test_each_extract_is_read_once_and_repeated_requests_count_once(spark, scratch, monkeypatch):
    source = {name: spark.createDataFrame(rows, schemas.SOURCE_TABLES[name]) for name, rows in (
        ("departments", DEPARTMENTS), ("patients", [*PATIENTS, (None, "no id", None, None, None)]), ("admissions", ADMISSIONS), ("appointments", APPOINTMENTS))}
    roots = [f"{scratch}/{layer}" for layer in ("raw", "bronze", "silver", "gold")]
    layers.extract_source_to_raw(spark, source, roots[0], DAY)
    layers.raw_to_bronze(spark, *roots[:2], DAY)
    layers.bronze_to_silver(spark, *roots[1:3], DAY)
    layers.silver_to_gold(spark, *roots[2:], DAY)
    read, scan = [], files.csv_text_scan
    monkeypatch.setattr(files, "csv_text_scan", lambda session, path, columns: read.append(path) or scan(session, path, columns))
    requests = spark.createDataFrame([(PATIENTS[0][0],), (PATIENTS[0][0],), (None,)], "patient_id long")
    counts = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erasure.erase_patients(spark, requests, *roots, DAY).collect()}
    assert counts["raw", "patients"] == counts["bronze", "patients"] == (len(PATIENTS) + 1, len(PATIENTS))
    for table in ("patients", "admissions", "appointments"):
        assert read.count(files.snapshot_path(roots[0], table, DAY)) == 1


def test_few_erased_patients_need_no_shuffle_of_the_tables(spark):
    rows = spark.createDataFrame(ADMISSIONS, schemas.SOURCE_TABLES["admissions"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the patients were read from a large table
    try:
        left = erasure._without(rows, erasure._few_to_all_tasks(spark.createDataFrame([(1,)], "patient_id long")))
        assert "BroadcastHashJoin" in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

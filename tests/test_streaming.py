"""Streaming jobs: batches in any order, run twice or stopped half-way, give the result of one pass."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.reference_sql import as_multiset
from wardline import schemas
from wardline.operators.readmissions import readmission_alerts
from wardline.sources import tables
from wardline.streaming import changes as streams


def batches(spark, root, n=3):
    feed = tables.admission_changes(spark, root)
    return [feed.where(F.pmod(F.xxhash64("change_id", "received_at"), F.lit(n)) == i) for i in range(n)]


def run_batches(parts, apply_batch, log_dir):
    """Batches 0 to 2, the last one run again after a stop that left half of its files."""
    for batch_id, part in enumerate(parts):
        apply_batch(part, batch_id)
    parts[0].sparkSession.read.parquet(f"{log_dir}/batch_id=2").limit(3).write.mode("append").parquet(f"{log_dir}/batch_id=2")
    apply_batch(parts[2], 2)


@pytest.fixture()
def parts(spark):
    found = batches(spark, tables_dir("odd"))
    return [found[2], found[0], found[1]]


def test_fold_stopped_half_way_is_ignored(spark, scratch, parts):
    streams.start_state(spark, tables.admissions(spark, tables_dir("odd")), scratch)
    for i, part in enumerate(parts):
        streams.log_latest_changes(part, i, scratch)
    before = as_multiset(streams.current_admissions(spark, scratch).collect())
    folded = parts[0].limit(1).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    folded.parquet(f"{scratch}/folded/upto=2")
    assert as_multiset(streams.current_admissions(spark, scratch).collect()) == before


def test_one_change_writes_one_small_folder(spark, scratch, parts):
    """A batch adds its own folder and leaves the snapshot and earlier batches alone."""
    streams.start_state(spark, tables.admissions(spark, tables_dir("odd")), scratch)
    streams.log_latest_changes(parts[0], 0, scratch)
    before = set(streams.current_admissions(spark, scratch).inputFiles())
    streams.log_latest_changes(parts[1].limit(1), 1, scratch)
    added = set(streams.current_admissions(spark, scratch).inputFiles()) - before
    assert before <= set(streams.current_admissions(spark, scratch).inputFiles())
    assert all("batch_id=1" in name for name in added)


def test_a_batch_opens_its_own_days_only(spark, scratch, parts):
    streams.append_new_changes(parts[0], 0, scratch)
    opened = streams.landed_changes(spark, scratch, [dt.date(2025, 4, 3)]).inputFiles()
    assert opened and all("change_date=2025-04-03" in name for name in opened)


def change(i, changed, received, op="INSERT", patient=1, admission=None, admitted=None, discharged=None):
    return (i, admission or i, op, changed, received, patient, 10, admitted, discharged, "Emergency", "K23")


def deliver(spark, feed_dir, rows):
    spark.createDataFrame(rows, schemas.ADMISSION_CHANGES).coalesce(1).write.mode("append").parquet(feed_dir)


def test_late_changes_are_counted(spark, scratch):
    """One change of the first hour arrives ten days late, another arrives twice."""
    hour, day = dt.datetime(2025, 4, 1, 9), dt.timedelta(days=1)
    feed, jobs = f"{scratch}/feed", (f"{scratch}/bronze", f"{scratch}/hours", f"{scratch}/checkpoint")
    deliver(spark, feed, [change(1, hour, hour), change(2, hour + 12 * day, hour + 12 * day)])
    streams.stream_hourly_change_counts(spark, feed, *jobs)
    deliver(spark, feed, [change(3, hour, hour + 10 * day), change(1, hour, hour + day), change(4, hour, hour, op="DELETE")])
    found = {(r.window_start, r.op): r.changes for r in streams.stream_hourly_change_counts(spark, feed, *jobs).collect()}
    assert sorted(found.values()) == [1, 1, 2]
    assert sum(found.values()) == streams.read_bronze_changes(spark, jobs[0]).count() == 4


def test_hour_counts_survive_a_stop(spark, scratch, parts):
    bronze, hours = f"{scratch}/bronze", f"{scratch}/hours"
    run_batches(parts, lambda part, i: streams.update_hour_counts(part, i, bronze, hours), hours)
    counted = streams.read_hour_counts(spark, hours).agg(F.sum("changes")).first()[0]
    assert counted == tables.admission_changes(spark, tables_dir("odd")).select("change_id").distinct().count()


def test_earliest_copy_wins_when_it_arrives_last(spark, scratch):
    at = dt.datetime(2025, 4, 1, 9)
    for i, delay in enumerate([3, 1, 2]):
        row = [change(7, at, at + dt.timedelta(hours=delay))]
        streams.append_new_changes(spark.createDataFrame(row, schemas.ADMISSION_CHANGES), i, scratch)
    row, = streams.read_bronze_changes(spark, scratch).collect()
    assert row.received_at - row.changed_at == dt.timedelta(hours=1)


def test_alerts_for_discharges_that_arrive_later(spark, scratch):
    at, day = dt.datetime(2025, 4, 5, 9), dt.date
    admissions = spark.createDataFrame([(50, 1, 10, day(2025, 2, 1), day(2025, 3, 6), "Elective", "K1"),
                                        (51, 2, 10, day(2025, 2, 1), day(2025, 3, 5), "Elective", "K1")], schemas.ADMISSIONS)
    first = [change(1, at, at, patient=1, admitted=day(2025, 4, 5)), change(2, at, at, patient=2, admitted=day(2025, 4, 5)),
             change(3, at, at, patient=3, admitted=day(2025, 4, 5), discharged=day(2025, 4, 5))]
    later = [change(4, at, at, op="UPDATE", patient=1, admission=60, discharged=day(2025, 4, 5))]
    for i, rows in enumerate([first, later, later]):
        batch = spark.createDataFrame(rows, schemas.ADMISSION_CHANGES)
        streams.update_alerts(batch, min(i, 1), admissions, f"{scratch}/bronze", f"{scratch}/alerts")
    found = [(r.change_id, r.previous_discharge_date) for r in streams.read_alerts(spark, f"{scratch}/alerts").collect()]
    assert found == [(1, day(2025, 4, 5))]  # patient 2 left 31 days before, patient 3 has no other admission
    whole = readmission_alerts(admissions, spark.createDataFrame(first + later, schemas.ADMISSION_CHANGES))
    assert [(r.change_id, r.previous_discharge_date) for r in whole.collect()] == found

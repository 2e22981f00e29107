"""Jobs that are stopped in the middle of a write and started again."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.reference_sql import as_multiset
from wardline import schemas, session
from wardline.plans import layers, refresh
from wardline.sources import files, tables


@pytest.fixture(scope="module")
def sources(spark):
    return tables.source_tables(spark, tables_dir("sf0.001"))


def stop_at_move(monkeypatch, number):
    """Make the ``number``-th move of a file fail, as a stop at that moment would."""
    moves, real = [], files._rename

    def rename(spark, source, target):
        moves.append(source)
        if len(moves) == number:
            raise OSError("stopped")
        real(spark, source, target)

    monkeypatch.setattr(files, "_rename", rename)


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    files.replace_parquet(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        files.replace_parquet(broken, path)
    files.finish_replacement(spark, path)
    assert spark.read.parquet(path).count() == 5


@pytest.mark.parametrize("stop", [1, 2, 4])
def test_gold_table_stopped_while_moved(spark, scratch, monkeypatch, stop):
    files.parquet_sink(spark.range(5), scratch, "kpis")
    with monkeypatch.context() as patched:
        stop_at_move(patched, stop)
        with pytest.raises(OSError):
            files.parquet_sink(spark.range(0, 30, 1, 3), scratch, "kpis")
    assert files.parquet_scan(spark, scratch, "kpis").count() == 30
    assert layers.layer_tables(spark, scratch) == ["kpis"]


def test_failed_write_after_a_stopped_move_leaves_the_moved_table(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    with monkeypatch.context() as patched:
        stop_at_move(patched, 2)
        with pytest.raises(OSError):
            files.replace_parquet(spark.range(0, 30, 1, 3), path)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        files.replace_parquet(broken, path)
    assert spark.read.parquet(path).count() == 30


def run_refresh(spark, sources, root, day, as_of="2025-03-31", publish=None):
    return {(r.layer, r.table_name): r.row_count for r in refresh.daily_refresh_run(spark, sources, root, day, as_of, publish).collect()}


def test_day_stopped_another_run_and_day_restarted(spark, sources, scratch, monkeypatch):
    fewer = {**sources, "admissions": sources["admissions"].limit(3)}
    with monkeypatch.context() as patched:
        patched.setattr(layers, "silver_to_gold", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run_refresh(spark, sources, scratch, "2025-03-31")
    assert run_refresh(spark, fewer, scratch, "2025-04-01")["bronze", "admissions"] == 3
    counts = run_refresh(spark, sources, scratch, "2025-03-31")
    assert counts["bronze", "admissions"] == sources["admissions"].count()
    assert files.parquet_scan(spark, f"{scratch}/bronze", "admissions").count() == sources["admissions"].count()
    assert files.snapshot_dates(spark, f"{scratch}/raw", "admissions") == ["2025-03-31", "2025-04-01"]


def test_finished_day_runs_again_with_other_parameters_or_sources(spark, sources, scratch):
    run_refresh(spark, sources, scratch, "2025-03-31")
    before = files.parquet_scan(spark, f"{scratch}/silver", "patients").agg(F.max("age")).first()[0]
    run_refresh(spark, sources, scratch, "2025-03-31", as_of="2035-03-31", publish=f"{scratch}/published")
    assert files.parquet_scan(spark, f"{scratch}/silver", "patients").agg(F.max("age")).first()[0] == before + 10
    assert layers.layer_tables(spark, f"{scratch}/published") == sorted(layers.GOLD_TABLES)
    corrected = {**sources, "admissions": sources["admissions"].limit(3)}
    assert run_refresh(spark, corrected, scratch, "2025-03-31")["bronze", "admissions"] == 3


def test_single_table_extract_and_publication_of_raw(spark, sources, scratch):
    raw, target = f"{scratch}/raw", f"{scratch}/target"
    layers.extract_source_to_raw(spark, {"patients": sources["patients"]}, raw, "2025-03-30")
    assert layers.layer_tables(spark, raw) == ["patients"]
    layers.extract_source_to_raw(spark, sources, raw, "2025-03-31")
    counts = {r.table_name: r.row_count for r in layers.publish_layer(spark, raw, target).collect()}
    assert counts == {t: df.count() * (2 if t == "patients" else 1) for t, df in sources.items()}
    for table, schema in schemas.SOURCE_TABLES.items():
        copy = files.read_raw_snapshot(spark, target, table, "2025-03-31", schema)
        assert as_multiset(copy.collect()) == as_multiset(files.empty_text_as_null(sources[table]).collect())


def test_bronze_load_logs_row_counts(spark, sources, scratch, caplog):
    layers.extract_source_to_raw(spark, sources, f"{scratch}/raw", "2025-03-31")
    with caplog.at_level(logging.INFO, logger="wardline"):
        layers.raw_to_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", "2025-03-31")
    assert f"patients: {sources['patients'].count()} rows written" in caplog.text


def test_machine_local_folder_only_for_local_masters():
    assert session.runs_in_one_process("local") and session.runs_in_one_process("local[8]")
    assert not any(map(session.runs_in_one_process, ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://host"]))

"""Layer jobs: reruns are idempotent, a stopped refresh resumes, loads skip what is done."""

from __future__ import annotations

import pytest

from tests.conftest import tables_dir
from tests.reference_sql import as_multiset
from wardline import schemas
from wardline.plans import layers, refresh, targets
from wardline.sources import files, tables


@pytest.fixture(scope="module")
def sources(spark):
    return tables.source_tables(spark, tables_dir("sf0.001"))


def test_refresh_resumes_after_a_stop(spark, sources, scratch, monkeypatch):
    calls = {"gold": 0}
    real = layers.silver_to_gold

    def stop_once(*args, **kwargs):
        calls["gold"] += 1
        if calls["gold"] == 1:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(layers, "silver_to_gold", stop_once)
    with pytest.raises(RuntimeError):
        refresh.daily_refresh_run(spark, sources, f"{scratch}/a", "2025-03-31", "2025-03-31")
    resumed = refresh.daily_refresh_run(spark, sources, f"{scratch}/a", "2025-03-31", "2025-03-31").collect()
    monkeypatch.setattr(layers, "silver_to_gold", real)
    straight = refresh.daily_refresh_run(spark, sources, f"{scratch}/b", "2025-03-31", "2025-03-31").collect()
    assert as_multiset(resumed) == as_multiset(straight)
    for table in layers.GOLD_TABLES:
        a = files.parquet_scan(spark, f"{scratch}/a/gold", table).collect()
        b = files.parquet_scan(spark, f"{scratch}/b/gold", table).collect()
        assert as_multiset(a) == as_multiset(b)


def test_bronze_equals_source_rows(spark, sources, scratch):
    layers.extract_source_to_raw(spark, sources, f"{scratch}/raw", "2025-03-30")
    layers.extract_source_to_raw(spark, sources, f"{scratch}/raw", "2025-03-31")
    counts = layers.raw_to_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", "2025-03-31").collect()
    assert {r.table_name: r.row_count for r in counts} == {t: df.count() for t, df in sources.items()}
    bronze = files.parquet_scan(spark, f"{scratch}/bronze", "patients")
    expected = files.empty_text_as_null(sources["patients"])
    assert as_multiset(bronze.collect()) == as_multiset(expected.collect())


def test_publish_leaves_other_tables(spark, sources, scratch):
    silver = f"{scratch}/silver"
    for name, df in sources.items():
        df.write.parquet(f"{silver}/{name}")
    target = f"{scratch}/target"
    sources["departments"].write.parquet(f"{target}/unrelated")
    sources["departments"].write.parquet(f"{target}/patients")
    counts = layers.publish_layer(spark, silver, target).collect()
    assert sorted(r.table_name for r in counts) == sorted(sources)
    assert spark.read.parquet(f"{target}/unrelated").count() == sources["departments"].count()
    assert spark.read.parquet(f"{target}/patients").count() == sources["patients"].count()


def test_full_refresh_replaces_older_rows(spark, sources, scratch):
    db = f"{scratch}/db"
    targets.create_source_tables(spark, db)
    for name, df in sources.items():
        df.write.mode("append").parquet(f"{db}/{name}")
    counts = targets.full_refresh_parquet(spark, sources, db).collect()
    for r in counts:
        assert spark.read.parquet(f"{db}/{r.table_name}").count() == r.row_count == sources[r.table_name].count()
    with pytest.raises(targets.ConstraintViolation):
        targets.full_refresh_parquet(spark, sources, f"{scratch}/db2", enforce=True)


def test_registered_source_tables_are_typed_and_queryable(spark, sources, scratch):
    db = f"{scratch}/db"
    targets.create_source_tables(spark, db)
    names = targets.register_source_tables(spark, db, prefix="ward_")
    assert names == ["ward_departments", "ward_patients", "ward_admissions", "ward_appointments"]
    assert spark.table("ward_admissions").schema == schemas.ADMISSIONS
    sources["departments"].write.mode("append").parquet(f"{db}/departments")
    spark.catalog.refreshTable("ward_departments")
    assert spark.sql("SELECT count(*) AS n FROM ward_departments").first().n == sources["departments"].count()


def test_profile_counts_copies_after_dealing_rows_out(spark):
    # Made-up extract with missing fields and repeated rows.
    rows = [("1", "A", None), ("1", "A", ""), ("1", "A", "NULL"), ("2", None, "x"), ("2", "n/a", "x"), ("2", " ", "x"), (None, None, None)]
    text = spark.createDataFrame(rows, "patient_id string, gender string, postcode string")
    for tasks in (1, 3):
        profile = layers.profile_extract(text, "patients", tasks)
        row = profile.first()
        assert (row.row_count, row.column_count, row.duplicate_rows, row.total_null_values) == (7, 3, 3, 8)
        assert (row.nulls_patient_id, row.nulls_gender, row.nulls_postcode) == (1, 3, 4)
    reading = profile._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "Aggregate" not in reading  # a reading task holds no rows
    assert layers.profile_extract(text.limit(0), "patients", 1).first().row_count == 0

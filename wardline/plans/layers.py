"""The daily refresh as Spark jobs, one function per layer.

source -> raw     every source table landed whole as a dated CSV snapshot
raw    -> report  a validation profile of the raw extracts (report only)
raw    -> bronze  one date's snapshot typed by the declared schema, as Parquet
bronze -> silver  deduplicated patients with ages, stays with lengths,
                  appointments with breach flags
silver -> gold    admission KPIs, waiting-list KPIs, patient demographics
gold   -> publish each table copied to its publication location

Each job reads, transforms and writes in one lazy plan per table; row counts
are taken with ``observe`` during the write, so no table is scanned twice.
Every write replaces only its own table, so rerunning any job with the same
parameters gives the same tables.  Row counts are logged.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline import schemas
from wardline.operators import activity, kpis, patients as pat
from wardline.sources import files

log = logging.getLogger(__name__)

SILVER_TABLES = ["departments", "patients", "admissions", "appointments"]
GOLD_TABLES = ["admission_kpis", "waiting_list_kpis", "patient_demographics"]
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the rows written, counted during the same pass."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def write_tables_concurrently(writes: dict) -> list[tuple[str, int]]:
    """Run one counted write per table as concurrent Spark jobs; returns (table, rows) in input order.

    The tables of a layer are independent, so submitting their jobs together
    lets small tables run beside large ones instead of after them.
    """
    if not writes:
        return []
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(job) for name, job in writes.items()}
        counts = [(name, futures[name].result()) for name in writes]
    for name, rows in counts:
        log.info("%s: %d rows written", name, rows)
    return counts


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A small result table of (table_name, row_count) rows, one per table written."""
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def extract_source_to_raw(spark: SparkSession, sources: dict[str, DataFrame], raw_root: str,
                          load_date) -> DataFrame:
    """Land each given source table, whole and unfiltered, as a CSV snapshot under ``load_date``."""
    writes = {}
    for table in [t for t in schemas.SOURCE_TABLE_ORDER if t in sources]:
        df = sources[table].select(*[f.name for f in schemas.SOURCE_TABLES[table].fields])
        writes[table] = (lambda d=df, t=table: write_counted(
            d, lambda out: files.land_raw_snapshot(out, raw_root, t, load_date)))
    counts = write_tables_concurrently(writes)
    result = counts_frame(spark, counts)
    return result.select("table_name", F.lit(files.day_text(load_date)).cast("date").alias("load_date"),
                         "row_count")


def copy_patients_to_raw(patients: DataFrame, raw_root: str) -> DataFrame:
    """Copy the patients table alone, as CSV at ``adf_extract/patients.csv``; returns the copy read back.

    Dated snapshots of any table stay as they are.
    """
    columns = [f.name for f in schemas.PATIENTS.fields]
    path = f"{raw_root.rstrip('/')}/adf_extract/patients.csv"
    files.csv_sink(patients.select(*columns), path)
    return files.empty_text_as_null(files.csv_scan(patients.sparkSession, path, schemas.PATIENTS))


# Stored bytes of an extract for each task that looks for its repeated rows: packed, some 125,000 rows.
BYTES_PER_PROFILE_TASK = 2_000_000

# Columns of the validation report, in the order they are first seen across the tables.
REPORT_COLUMNS = list(dict.fromkeys(
    f.name for t in schemas.SOURCE_TABLE_ORDER for f in schemas.SOURCE_TABLES[t].fields))


def profile_extract(text: DataFrame, table: str, tasks: int) -> DataFrame:
    """One report row for an extract read as text: rows, columns, repeats and missing fields.

    A field is missing when empty or exactly one of the pandas missing-value
    tokens; nothing else (spaces, other case) is.  Repeated rows compare
    every field with missing equal to missing.

    Most rows differ, so counting copies where the rows are read would hold all
    rows of a reading task in memory.  They are dealt out to ``tasks`` tasks instead.
    """
    tokens = F.array(*[F.lit(t) for t in files.MISSING_TOKENS])
    cleaned = text.select(*[F.when(F.col(c).isNull() | (F.col(c) == "") | F.array_contains(tokens, F.col(c)),
                                   F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                            for c in text.columns])
    groups = cleaned.repartition(tasks, *cleaned.columns).groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("_n"))
    summary = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(f"nulls_{c}")
          for c in cleaned.columns])
    total = reduce(lambda a, b: a + b, [F.col(f"nulls_{c}") for c in cleaned.columns])
    return summary.select(
        F.lit(table).alias("table_name"), "row_count", F.lit(len(text.columns)).cast("long").alias("column_count"),
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
        total.cast("long").alias("total_null_values"),
        *[(F.col(f"nulls_{c}") if c in cleaned.columns else F.lit(None).cast("long")).alias(f"nulls_{c}")
          for c in REPORT_COLUMNS])


def raw_extract_validation_report(spark: SparkSession, raw_root: str, load_date,
                                  report_path: str | None = None) -> DataFrame:
    """Profile each table's raw extract; optionally write the report as one CSV file.

    The report never stops the run: it records counts for people to read.
    """
    rows = []
    for table in schemas.SOURCE_TABLE_ORDER:
        columns = [f.name for f in schemas.SOURCE_TABLES[table].fields]
        path = files.snapshot_path(raw_root, table, load_date)
        text = files.csv_text_scan(spark, path, columns)
        rows.append(profile_extract(text, table, 1 + files.stored_bytes(spark, path) // BYTES_PER_PROFILE_TASK))
    report = reduce(lambda a, b: a.unionByName(b), rows)
    if report_path:
        files.csv_sink(report, report_path, single_file=True)
        report = files.csv_scan(spark, report_path, report.schema)
    return report


def raw_to_bronze(spark: SparkSession, raw_root: str, bronze_root: str, load_date) -> DataFrame:
    """Type one load date's snapshots by the declared schema and store them as bronze Parquet.

    Nothing is cleaned: repeats, orphans and odd values are kept.  A value
    that does not fit its type fails the job.  Rows are counted as they are
    written.
    """
    writes = {}
    for table in schemas.SOURCE_TABLE_ORDER:
        df = files.read_raw_snapshot(spark, raw_root, table, load_date, schemas.SOURCE_TABLES[table])
        writes[table] = (lambda d=df, t=table: write_counted(d, lambda out: files.parquet_sink(out, bronze_root, t)))
    counts = write_tables_concurrently(writes)
    return counts_frame(spark, counts)


def silver_tables(layer: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The four silver tables from the four bronze (or source) tables."""
    return {
        "departments": layer["departments"],
        "patients": pat.silver_patients(layer["patients"], as_of),
        "admissions": activity.silver_admissions(layer["admissions"]),
        "appointments": activity.silver_appointments(layer["appointments"]),
    }


def bronze_to_silver(spark: SparkSession, bronze_root: str, silver_root: str, as_of) -> DataFrame:
    """Refine the bronze tables into silver tables, replacing the previous silver tables."""
    bronze = {t: files.parquet_scan(spark, bronze_root, t) for t in SILVER_TABLES}
    counts = write_tables_concurrently({
        table: (lambda d=df, t=table: write_counted(d, lambda out: files.parquet_sink(out, silver_root, t)))
        for table, df in silver_tables(bronze, as_of).items()})
    return counts_frame(spark, counts)


def gold_tables(silver: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The three gold tables from silver tables.

    Silver patients are already deduplicated, so demographics counts them as they are.
    """
    return {
        "admission_kpis": kpis.admission_kpis(silver["admissions"], silver["departments"]),
        "waiting_list_kpis": kpis.waiting_list_kpis(silver["appointments"], silver["departments"]),
        "patient_demographics": pat.demographics_of_distinct(silver["patients"], as_of),
    }


def silver_to_gold(spark: SparkSession, silver_root: str, gold_root: str, as_of) -> DataFrame:
    """Build and store the three gold tables, replacing the previous ones."""
    silver = {t: files.parquet_scan(spark, silver_root, t) for t in SILVER_TABLES}
    counts = write_tables_concurrently({
        table: (lambda d=df, t=table: write_counted(d, lambda out: files.parquet_sink(out, gold_root, t)))
        for table, df in gold_tables(silver, as_of).items()})
    return counts_frame(spark, counts)


def layer_tables(spark: SparkSession, layer_root: str) -> list[str]:
    """Names of the tables of a layer: its folders, without those that hold working files."""
    return [name for name in files.child_names(spark, layer_root) if not name.startswith(("_", "."))]


def csv_folders(spark: SparkSession, layer_root: str, table: str) -> list[str]:
    """Relative paths of the CSV folders of a raw table: its dated snapshots, or CSV copies below it."""
    inside = files.child_names(spark, f"{layer_root.rstrip('/')}/{table}")
    return [f"{table}/{name}" for name in inside if name.startswith("load_date=") or name.endswith(".csv")]


def _publish_csv(spark: SparkSession, layer_root: str, target_root: str, path: str) -> int:
    """Copy one CSV folder to the same relative path, text as stored; an empty one stays an empty one."""
    source, table = f"{layer_root.rstrip('/')}/{path}", path.split("/")[0]
    if table in schemas.SOURCE_TABLES:
        text = files.csv_text_scan(spark, source, [f.name for f in schemas.SOURCE_TABLES[table].fields])
    else:
        text = spark.read.options(**files.CSV_READ_OPTIONS).csv(source)
    return write_counted(text, lambda df: files.csv_sink(df, f"{target_root.rstrip('/')}/{path}"))


def publish_layer(spark: SparkSession, layer_root: str, target_root: str,
                  tables: list[str] | None = None) -> DataFrame:
    """Copy each table of a layer to the target under the same relative path, replacing it there.

    A raw table is copied with all its CSV folders, each by itself, so the
    functions that read raw storage also read the copy.  Any other is copied as
    Parquet.  Tables at the target that the layer lacks are left alone.  Rows are
    counted as they are copied.
    """
    writes = {}
    for table in tables or layer_tables(spark, layer_root):
        folders = csv_folders(spark, layer_root, table)
        if folders:
            writes[table] = lambda paths=folders: sum(_publish_csv(spark, layer_root, target_root, p) for p in paths)
            continue
        df = files.parquet_scan(spark, layer_root, table)
        writes[table] = (lambda d=df, t=table: write_counted(d, lambda out: files.parquet_sink(out, target_root, t)))
    return counts_frame(spark, write_tables_concurrently(writes))

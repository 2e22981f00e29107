"""Erase patients from every storage layer.

Raw snapshots and bronze tables are written again without the patients' rows; silver
and gold are then rebuilt from what is left, so every total and every kept record
follows.  A stopped erasure is completed by running it again with the same patients.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.quality import union_all
from wardline.plans import layers
from wardline.sources import files

PATIENT_TABLES = ["patients", "admissions", "appointments"]
# Up to this many patients (some 30 MB in memory) are sent to every task, so that the tables needn't be shuffled.
PATIENTS_TO_BROADCAST = 1_000_000


def _few_to_all_tasks(patients: DataFrame) -> DataFrame:
    """The ids to erase, marked for broadcast unless there are very many."""
    ids = patients.select("patient_id")
    return F.broadcast(ids) if ids.count() <= PATIENTS_TO_BROADCAST else ids


def _without(rows: DataFrame, patients: DataFrame, counts: Observation | None = None) -> DataFrame:
    """The rows of other patients than the given ones, each of whom is given once.

    ``counts`` gets the number of all rows and of those that stay, taken as they are read.
    """
    erased = patients.select(F.col("patient_id").cast("long").alias("_erased"))
    marked = rows.join(erased, F.col("patient_id").cast("long") == F.col("_erased"), "left")
    stays = F.col("_erased").isNull()
    if counts:
        marked = marked.observe(counts, F.count(F.lit(1)).alias("before"), F.count_if(stays).alias("after"))
    return marked.where(stays).drop("_erased")


def _write_without(rows: DataFrame, patients: DataFrame, write) -> tuple[int, int]:
    """Run ``write`` with the rows of other patients; returns the number of rows before and after."""
    counts = Observation()
    write(_without(rows, patients, counts))
    return counts.get["before"], counts.get["after"]


def rewrite_csv_without(spark: SparkSession, path: str, columns: list[str], patients: DataFrame) -> tuple[int, int]:
    """Replace the CSV extract at ``path`` by its rows of other patients, every value as it was written.

    The rows that stay are first written whole beside the extract.  A stop while the
    extract itself is written leaves it unfinished (without ``_SUCCESS``), and the next
    call takes the rows from there.  Returns the number of rows before and after; an
    unfinished extract counts as it is once completed.
    """
    parent, _, name = path.rpartition("/")
    beside = f"{parent}/_remaining_{name.removesuffix('.csv')}"

    def write_extract(left: DataFrame) -> None:
        files.csv_sink(left, path, compression=files.SNAPSHOT_COMPRESSION if name.startswith("load_date=") else "none")

    if files.path_exists(spark, f"{path}/_SUCCESS"):
        before, after = _write_without(files.csv_text_scan(spark, path, columns), patients,
                                       lambda left: left.write.mode("overwrite").parquet(beside, compression="zstd"))
        left = spark.read.parquet(beside)
        write_extract(left)
    elif files.path_exists(spark, f"{beside}/_SUCCESS"):
        # The rows were put there for an earlier erasure, perhaps of other patients.
        left = spark.read.parquet(beside)
        _, after = _write_without(left, patients, write_extract)
        before = after
    else:
        raise ValueError(f"{path} was never finished: extract it again before erasing patients")
    # The copy holds patients who may be erased later.
    (spark.createDataFrame([], left.schema).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(beside))
    return before, after


def _raw_extracts(spark: SparkSession, raw_root: str, table: str) -> list[str]:
    """Every extract of a table in raw storage, unfinished ones included."""
    folder = f"{raw_root.rstrip('/')}/{table}"
    found = [f"{folder}/{name}" for name in files.child_names(spark, folder) if name.startswith("load_date=")]
    copy = f"{raw_root.rstrip('/')}/adf_extract/{table}.csv"
    return found + [copy] * files.path_exists(spark, copy)


def row_counts(spark: SparkSession, raw_root: str, bronze_root: str, silver_root: str, gold_root: str,
               counted: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """``layer, table_name, row_count`` of every table; a raw table's extracts are counted together.

    Tables whose rows are ``counted`` already, by layer and name, aren't read.
    """
    counted = counted or {}
    found = []
    for table in schemas.SOURCE_TABLE_ORDER:
        columns = [f.name for f in schemas.SOURCE_TABLES[table].fields]
        if ("raw", table) not in counted:
            found += [("raw", table, files.csv_text_scan(spark, path, columns)) for path in _raw_extracts(spark, raw_root, table)]
    for layer, root, names in (("bronze", bronze_root, schemas.SOURCE_TABLE_ORDER), ("silver", silver_root, layers.SILVER_TABLES),
                               ("gold", gold_root, layers.GOLD_TABLES)):
        found += [(layer, table, files.parquet_scan(spark, root, table)) for table in names if (layer, table) not in counted]
    counts = [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "n")
              for layer, table, rows in found]
    known = spark.createDataFrame([(*place, n) for place, n in counted.items()], "layer string, table_name string, n long")
    return union_all([known, *counts]).groupBy("layer", "table_name").agg(F.sum("n").alias("row_count"))


def erase_patients(spark: SparkSession, patients: DataFrame, raw_root: str, bronze_root: str, silver_root: str,
                   gold_root: str, as_of) -> DataFrame:
    """Erase the given ``patient_id`` values from all layers; returns the rows of every table before and after.

    Departments and the rows of other patients, unknown ones included, stay as they are.
    A second run with the same patients changes nothing.  Rows are counted as they are rewritten.
    """
    roots = raw_root, bronze_root, silver_root, gold_root
    before, after = Counter(), Counter()
    extracts = [(table, path) for table in PATIENT_TABLES for path in _raw_extracts(spark, raw_root, table)]
    requested = patients.select(F.col("patient_id").cast("long")).distinct().persist()
    try:
        patients = _few_to_all_tasks(requested)
        # Extracts that an earlier erasure left unfinished are completed first.
        for table, path in sorted(extracts, key=lambda extract: files.path_exists(spark, f"{extract[1]}/_SUCCESS")):
            had, has = rewrite_csv_without(spark, path, [f.name for f in schemas.SOURCE_TABLES[table].fields], patients)
            before["raw", table] += had
            after["raw", table] += has
        for table in PATIENT_TABLES:
            before["bronze", table], after["bronze", table] = _write_without(
                files.parquet_scan(spark, bronze_root, table), patients, lambda left, t=table: files.parquet_sink(left, bronze_root, t))
    finally:
        requested.unpersist()
    counted = row_counts(spark, *roots, before).withColumnRenamed("row_count", "rows_before").collect()
    for layer, written in (("silver", layers.bronze_to_silver(spark, bronze_root, silver_root, as_of)),
                           ("gold", layers.silver_to_gold(spark, silver_root, gold_root, as_of))):
        after.update({(layer, r["table_name"]): r["row_count"] for r in written.collect()})
    return (spark.createDataFrame(counted, "layer string, table_name string, rows_before long")
            .join(row_counts(spark, *roots, after).withColumnRenamed("row_count", "rows_after"), ["layer", "table_name"]))

"""Gold admission KPIs that the change feed keeps up to date.

The KPIs are sums: admissions, stays, days of stay and open stays per department.  A
changed admission takes its old part back and adds its new one.  So an update needs the
old part of the changed admissions only.

``state/`` holds, for every admission, its parts and the version they come from, in
folders by range of admission ids.  An update reads the folders of the ids it touches and
adds one folder of its own.  ``sums/`` holds the change of the sums of every update, a few
rows each; gold is their total.

An update counts from the moment its state is completely written.  One that was stopped
before leaves nothing behind that is read; one stopped later is completed by the next.
A change that is not newer than the stored version of its admission changes nothing, so
portions may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions import clinical as C
from wardline.operators import changes as chg
from wardline.operators.departments import SITE_AND_NAME, roll_up_to_site_and_name
from wardline.sources import files

SUMS = ["admissions", "stays", "stay_days", "open_stays"]
PARTS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ["department_id", *SUMS]]))
STATE_SCHEMA = T.StructType([T.StructField("admission_id", T.LongType()), T.StructField("changed_at", T.TimestampType()),
                             T.StructField("change_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                             T.StructField("parts", PARTS), T.StructField("before", PARTS)])
ID_RANGES = 32


def _version():
    """What makes a change newer; of re-delivered copies the one received first counts."""
    return F.struct("changed_at", "change_id", (-F.unix_micros("received_at")).alias("received_early"))


def _parts(rows: DataFrame) -> DataFrame:
    """What each admission adds to the sums of its departments: ``admission_id, parts``."""
    stay = C.length_of_stay_days()
    per_department = rows.groupBy("admission_id", "department_id").agg(
        F.count(F.lit(1)).alias("admissions"), F.count(stay).alias("stays"),
        F.coalesce(F.sum(stay), F.lit(0)).cast("long").alias("stay_days"),
        F.count_if(F.col("discharge_date").isNull()).alias("open_stays"))
    return per_department.groupBy("admission_id").agg(F.collect_list(F.struct("department_id", *SUMS)).cast(PARTS).alias("parts"))


def _updates(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written updates below a folder."""
    return sorted(int(name.split("=")[1]) for name in files.child_names(spark, folder)
                  if files.path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def _ids_per_range(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(f"{root}/layout").first()["ids_per_range"]


def _id_range(ids_per_range: int):
    return F.floor(F.col("admission_id") / F.lit(ids_per_range)).cast("long")


def _write_update(rows: DataFrame, root: str, number: int, ids_per_range: int) -> None:
    """``rows``: ``admission_id, changed_at, change_id, received_at, parts, before``."""
    empty = F.array().cast(PARTS)
    (rows.select("admission_id", "changed_at", "change_id", "received_at", F.coalesce("parts", empty).alias("parts"),
                 F.coalesce("before", empty).alias("before"), _id_range(ids_per_range).alias("id_range"))
     .repartition("id_range").sortWithinPartitions("id_range", "admission_id")
     .write.mode("overwrite").partitionBy("id_range").parquet(f"{root}/state/update={number}"))


def _stored_state(spark: SparkSession, root: str, id_ranges: list[int]) -> DataFrame:
    """The newest version of every admission in the given id ranges; no other folder is opened."""
    wanted = {f"id_range={r}" for r in id_ranges}
    updates = [f"{root}/state/update={n}" for n in _updates(spark, f"{root}/state")]
    found = [f"{update}/{name}" for update in updates for name in files.child_names(spark, update) if name in wanted]
    log = spark.read.schema(STATE_SCHEMA).parquet(*found) if found else spark.createDataFrame([], STATE_SCHEMA)
    # The snapshot has no version; a null comes before every change.
    newest = F.max(F.struct(_version().alias("version"), "parts"))
    return log.groupBy("admission_id").agg(newest.alias("newest")).select("admission_id", "newest.*")


def start_incremental_gold(admissions: DataFrame, departments: DataFrame, root: str, id_ranges: int = ID_RANGES) -> DataFrame:
    """Build the state and gold from a snapshot of admissions, unless ``root`` holds them already; returns gold."""
    spark = admissions.sparkSession
    if not _updates(spark, f"{root}/state"):
        span = admissions.agg(F.min("admission_id").alias("low"), F.max("admission_id").alias("high")).first()
        width = max(1, -(-((span["high"] or 0) - (span["low"] or 0) + 1) // id_ranges))
        spark.createDataFrame([(width,)], "ids_per_range long").write.mode("overwrite").parquet(f"{root}/layout")
        snapshot = _parts(admissions.distinct()).select(
            "*", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast(PARTS).alias("before"))
        _write_update(snapshot, root, 0, width)
    return store_gold(spark, departments, root)


def refresh_gold(changes: DataFrame, departments: DataFrame, root: str) -> DataFrame:
    """Apply one portion of the change feed to the stored KPIs; returns gold.

    For every admission the latest change decides (``changed_at``, then ``change_id``):
    a DELETE removes its rows, any other replaces them by the change's row image.
    """
    spark = changes.sparkSession
    width = _ids_per_range(spark, root)
    latest = chg.latest_changes(changes)
    touched = [row[0] for row in latest.select(_id_range(width)).distinct().collect()]
    stored = _stored_state(spark, root, touched).withColumnRenamed("parts", "before")
    newer = F.col("version").isNull() | (_version() > F.col("version"))
    accepted = latest.join(stored, "admission_id", "left").where(newer)
    images = _parts(latest.where(F.col("op") != "DELETE"))
    _write_update(accepted.select("admission_id", "changed_at", "change_id", "received_at", "before").join(images, "admission_id", "left"),
                  root, _updates(spark, f"{root}/state")[-1] + 1, width)
    return store_gold(spark, departments, root)


def store_gold(spark: SparkSession, departments: DataFrame, root: str) -> DataFrame:
    """Work out the sums of updates that lack them, then replace the gold table by the total."""
    known = set(_updates(spark, f"{root}/sums"))
    for number in _updates(spark, f"{root}/state"):
        if number not in known:
            rows = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state/update={number}")
            signed = rows.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), "parts"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("parts")))).alias("side"))
            steps = signed.select("side.sign", F.inline("side.parts")).groupBy("department_id").agg(
                *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in SUMS])
            steps.coalesce(1).write.mode("overwrite").parquet(f"{root}/sums/update={number}")
    total = spark.read.parquet(*[f"{root}/sums/update={n}" for n in _updates(spark, f"{root}/sums")])
    merged = roll_up_to_site_and_name(total.groupBy("department_id").agg(*[F.sum(c).alias(c) for c in SUMS]), departments,
                                      *[F.sum(c).alias(c) for c in SUMS])
    mean = F.when(F.col("stays") > 0, F.col("stay_days").cast("double") / F.col("stays"))
    files.parquet_sink(merged.where(F.col("admissions") > 0).select(
        *SITE_AND_NAME, F.col("admissions").alias("total_admissions"), mean.alias("avg_length_of_stay_days"),
        F.col("open_stays").alias("active_admissions")), root, "admission_kpis")
    return files.parquet_scan(spark, root, "admission_kpis")

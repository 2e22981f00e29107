"""Streaming jobs over the admission change feed.

The feed is a folder that receives Parquet files of change messages, in any
order.  Every job keeps its progress in a checkpoint folder, which belongs to the
job's tables: both are kept, moved and dropped together.

Every table a stream writes is a log.  A micro-batch writes new folders named
after its batch id (``batch_id=<n>``), so a batch that is run again after a stop
overwrites its own unfinished folders and changes nothing else, and a batch costs
as much as its own changes, not as the table.  Readers merge the log.

* ``stream_changes_to_bronze`` lands each change once, in a folder of its UTC day.
  Copies of a change agree in that day, so a batch opens the folders of its own days
  only.  ``fold_change_log`` makes one folder of a day's many, also while the stream runs.
* ``stream_hourly_change_counts`` lands the batch in bronze and counts the
  touched days again from there, however late a change arrives.
* ``stream_admission_state`` logs the latest change per admission of each batch.
  The current table is the snapshot with the log merged in.  Now and then the log
  is folded into one change per admission.
* ``stream_readmission_alerts`` works out the alerts of the batch's patients
  again, from all discharges known by then.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline import schemas
from wardline.functions import clinical as C
from wardline.operators import changes as chg
from wardline.operators.readmissions import readmission_alerts
from wardline.sources import files

CHANGE_COLUMNS = chg.CHANGE_COLUMNS
# Days that are folded at the same time.
DAYS_AT_ONCE = 4
# Batches after which the state's change log is folded into one change per admission.
BATCHES_PER_FOLD = 100



def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed folder as a stream, files taken oldest first."""
    reader = spark.readStream.schema(schemas.ADMISSION_CHANGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(feed: DataFrame, checkpoint_dir: str, apply_batch: Callable[[DataFrame, int], None]) -> None:
    """Process what has arrived and stop; a later call continues from the checkpoint."""
    query = (feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def _read_log(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All batches of a table; empty before the first one."""
    if not files.child_names(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


# Landing changes in bronze.

def change_days(batch: DataFrame) -> list:
    """The UTC days of the batch's changes: a few values, used to prune what is read."""
    return [row[0] for row in batch.select(C.utc_date("changed_at")).distinct().collect()]


def day_folders(spark: SparkSession, bronze_dir: str, day, before: int | None = None) -> list[str]:
    """The folders that together hold a day's changes: its last finished fold and the batches after it.

    ``before`` leaves out the batches from that one on.
    """
    folds, landed = f"{bronze_dir}/folded/change_date={day}", f"{bronze_dir}/landed/change_date={day}"
    done = [name for name in files.child_names(spark, folds) if files.path_exists(spark, f"{folds}/{name}/_SUCCESS")]
    upto = max([int(name.split("=")[1]) for name in done], default=-1)
    batches = sorted(int(name.split("=")[1]) for name in files.child_names(spark, landed) if name.startswith("batch_id="))
    return [f"{folds}/upto={upto}"] * (upto >= 0) + [
        f"{landed}/batch_id={n}" for n in batches if n > upto and (before is None or n < before)]


def landed_days(spark: SparkSession, bronze_dir: str) -> list[str]:
    """All days of the change log."""
    names = files.child_names(spark, f"{bronze_dir}/landed")
    return [name.split("=")[1] for name in names if name.startswith("change_date=")]


def landed_changes(spark: SparkSession, bronze_dir: str, days: list | None = None, before: int | None = None) -> DataFrame:
    """The changes of the given days (all, if none are given); a re-delivered one may still be there twice."""
    days = landed_days(spark, bronze_dir) if days is None else days
    folders = [folder for day in days for folder in day_folders(spark, bronze_dir, day, before)]
    if not folders:
        return spark.createDataFrame([], schemas.ADMISSION_CHANGES)
    return spark.read.schema(schemas.ADMISSION_CHANGES).parquet(*folders)


def append_new_changes(batch: DataFrame, batch_id: int, bronze_dir: str) -> list:
    """Land the batch's changes that bronze does not hold yet; returns their days.

    A copy received earlier than the landed one is landed as well.  Readers prefer
    it, and folding drops the other.
    """
    days = change_days(batch)
    first = chg.dedup_admission_changes(batch).withColumn("change_date", C.utc_date("changed_at"))
    landed = landed_changes(batch.sparkSession, bronze_dir, days, batch_id).select(
        F.col("change_id").alias("landed_id"), F.col("received_at").alias("landed_at"))
    fresh = first.join(landed, (F.col("change_id") == F.col("landed_id")) & (F.col("landed_at") <= F.col("received_at")),
                       "left_anti")
    (fresh.withColumn("batch_id", F.lit(batch_id)).repartition("change_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("change_date", "batch_id").parquet(f"{bronze_dir}/landed"))
    return days


def fold_change_log(spark: SparkSession, bronze_dir: str) -> list[str]:
    """Write each day that has several folders into one, each change once; returns the days folded.

    The stream may land further changes meanwhile: a fold covers the batches that were
    there when it began, and readers take the later ones beside it.  A fold that was
    stopped is not read, and the next one does its work again.  Run one folding at a time.
    The folders that a fold replaces are not read any more.
    """

    def fold(day: str) -> str | None:
        folders = day_folders(spark, bronze_dir, day)
        if len(folders) < 2:
            return None
        upto = folders[-1].rsplit("=", 1)[1]
        changes = chg.dedup_admission_changes(spark.read.schema(schemas.ADMISSION_CHANGES).parquet(*folders))
        changes.write.mode("overwrite").parquet(f"{bronze_dir}/folded/change_date={day}/upto={upto}")
        return day

    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        return [day for day in pool.map(fold, landed_days(spark, bronze_dir)) if day]


def land_changes(spark: SparkSession, feed_dir: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Land what has arrived, without folding."""
    _run(read_feed(spark, feed_dir, files_per_batch), checkpoint_dir,
         lambda batch, batch_id: append_new_changes(batch, batch_id, bronze_dir))


def stream_changes_to_bronze(spark: SparkSession, feed_dir: str, bronze_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Land every change of the feed once in the bronze change table, fold it by day and return it."""
    land_changes(spark, feed_dir, bronze_dir, checkpoint_dir, files_per_batch)
    fold_change_log(spark, bronze_dir)
    return read_bronze_changes(spark, bronze_dir)


def read_bronze_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One row per change: the copy received first."""
    return chg.dedup_admission_changes(landed_changes(spark, bronze_dir))


# Hourly change counts.

HOUR_SCHEMA = "window_start timestamp, window_end timestamp, op string, changes long, batch_id long"


def update_hour_counts(batch: DataFrame, batch_id: int, bronze_dir: str, result_dir: str) -> None:
    """Land the batch, then count every day it touches again from bronze."""
    spark = batch.sparkSession
    days = append_new_changes(batch, batch_id, bronze_dir)
    known = landed_changes(spark, bronze_dir, days)
    hour = C.utc_hour_start("changed_at")
    counts = (known.groupBy(hour.alias("window_start"), "op").agg(F.count_distinct("change_id").alias("changes"))
              .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "op", "changes"))
    _write_batch(counts, result_dir, batch_id)


def read_hour_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest count per hour and op; counts only grow, so it is the largest."""
    log = _read_log(spark, result_dir, T.StructType.fromDDL(HOUR_SCHEMA))
    return log.groupBy("window_start", "window_end", "op").agg(F.max("changes").alias("changes"))


def stream_hourly_change_counts(spark: SparkSession, feed_dir: str, bronze_dir: str, result_dir: str,
                                checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct changes per UTC hour of ``changed_at`` and op; returns the result table."""
    _run(read_feed(spark, feed_dir, files_per_batch), checkpoint_dir,
         lambda batch, batch_id: update_hour_counts(batch, batch_id, bronze_dir, result_dir))
    return read_hour_counts(spark, result_dir)


# Current admission state.

STATE_LOG_SCHEMA = T.StructType([*schemas.ADMISSION_CHANGES.fields, T.StructField("batch_id", T.LongType())])


def start_state(spark: SparkSession, admissions: DataFrame, state_dir: str) -> None:
    """Store the snapshot the state starts from, unless an earlier run has."""
    snapshot = f"{state_dir}/snapshot"
    files.finish_replacement(spark, snapshot)
    if not files.path_exists(spark, snapshot):
        files.replace_parquet(admissions.select(*schemas.ADMISSION_ROW_COLUMNS).distinct(), snapshot)


def _last_fold(spark: SparkSession, state_dir: str, before: int | None = None) -> int:
    """Last batch that a finished fold covers, -1 without one."""
    done = [int(name.split("=")[1]) for name in files.child_names(spark, f"{state_dir}/folded")
            if files.path_exists(spark, f"{state_dir}/folded/{name}/_SUCCESS")]
    return max([n for n in done if before is None or n < before], default=-1)


def state_changes(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """The logged changes of the state table: the last fold and the batches after it."""
    fold = _last_fold(spark, state_dir, upto)
    log = _read_log(spark, f"{state_dir}/changes", STATE_LOG_SCHEMA).where(F.col("batch_id") > fold)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    log = log.select(*CHANGE_COLUMNS)
    return log if fold < 0 else log.unionByName(spark.read.parquet(f"{state_dir}/folded/upto={fold}"))


def log_latest_changes(batch: DataFrame, batch_id: int, state_dir: str, batches_per_fold: int = BATCHES_PER_FOLD) -> None:
    """Log the batch's latest change per admission, deletions included.

    Changes keep their version (``changed_at``, ``change_id``), so an older
    change that arrives late never wins over a newer one.
    """
    _write_batch(chg.latest_changes(batch).select(*CHANGE_COLUMNS), f"{state_dir}/changes", batch_id)
    if (batch_id + 1) % batches_per_fold == 0:
        folded = chg.latest_changes(state_changes(batch.sparkSession, state_dir, batch_id))
        folded.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/folded/upto={batch_id}")


def stream_admission_state(spark: SparkSession, admissions: DataFrame, feed_dir: str, state_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           batches_per_fold: int = BATCHES_PER_FOLD) -> DataFrame:
    """Keep the current-state admissions table up to date from the feed; returns its rows."""
    start_state(spark, admissions, state_dir)
    _run(read_feed(spark, feed_dir, files_per_batch), checkpoint_dir,
         lambda batch, batch_id: log_latest_changes(batch, batch_id, state_dir, batches_per_fold))
    return current_admissions(spark, state_dir)


def current_admissions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The admissions as of all changes logged so far."""
    return chg.merge_admission_changes(spark.read.parquet(f"{state_dir}/snapshot"), state_changes(spark, state_dir))


def department_census(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct open admissions per department, zero included."""
    totals = (admissions.where(F.col("discharge_date").isNull()).select("department_id", "admission_id").distinct()
              .groupBy("department_id").agg(F.count("admission_id").alias("open_admissions")))
    return (departments.select("department_id").join(totals, "department_id", "left")
            .select("department_id", F.coalesce("open_admissions", F.lit(0).cast("long")).alias("open_admissions")))


def live_department_census(spark: SparkSession, admissions: DataFrame, departments: DataFrame,
                           feed_dir: str, state_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Bring the state table up to date; returns open admissions per department."""
    current = stream_admission_state(spark, admissions, feed_dir, state_dir, checkpoint_dir, files_per_batch)
    return department_census(current, departments)


# Readmission alerts.

ALERT_COLUMNS = ["change_id", "admission_id", "patient_id", "department_id", "admission_date", "previous_discharge_date"]
ALERT_SCHEMA = ("change_id long, admission_id long, patient_id long, department_id long, admission_date date, "
                "previous_discharge_date date, batch_id long")


def update_alerts(batch: DataFrame, batch_id: int, admissions: DataFrame, bronze_dir: str, alerts_dir: str) -> None:
    """Land the batch, then write the alerts of its patients as far as they are known."""
    spark = batch.sparkSession
    append_new_changes(batch, batch_id, bronze_dir)
    patients = batch.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    known = landed_changes(spark, bronze_dir)
    alerts = readmission_alerts(admissions.join(patients, "patient_id", "left_semi"),
                                known.join(patients, "patient_id", "left_semi"))
    _write_batch(alerts.select(*ALERT_COLUMNS), alerts_dir, batch_id)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """One row per alert with the latest discharge found; later batches can only find later ones."""
    rest = [c for c in ALERT_COLUMNS if c != "previous_discharge_date"]
    log = _read_log(spark, alerts_dir, T.StructType.fromDDL(ALERT_SCHEMA))
    return log.groupBy(*rest).agg(F.max("previous_discharge_date").alias("previous_discharge_date"))


def stream_readmission_alerts(spark: SparkSession, admissions: DataFrame, feed_dir: str, bronze_dir: str,
                              alerts_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Newly admitted patients who left hospital 0 to 30 days before; returns the alerts."""
    _run(read_feed(spark, feed_dir, files_per_batch), checkpoint_dir,
         lambda batch, batch_id: update_alerts(batch, batch_id, admissions, bronze_dir, alerts_dir))
    return read_alerts(spark, alerts_dir)

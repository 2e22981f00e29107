"""Alert staff once when nothing has been heard of an open stay for some days.

The clock is the feed's own ``received_at``, so a replay gives the same alerts as the day
itself.  Each micro-batch moves the clock on and writes the alerts that fell due since the
batch before.  Only the news of the last days can make one due, so older changes are looked
up for the stays concerned alone.  Like every table a stream writes, changes, clock and
alerts are logs with a folder for each batch, which a repeated batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators import changes as chg
from wardline.operators.sequence import ordered_sequence
from wardline.streaming.changes import _read_log, _run, _write_batch, append_new_changes, landed_changes, read_feed

DAY_MICROS = 86_400_000_000
# How far behind the newest message others may arrive and still count.
LATE_DAYS = 1

ALERT = "admission_id long, alert_micros long, patient_id long, department_id long, admission_day int"
CLOCK = "now long, batch_id long"


def silent_stays(changes: DataFrame, silent_micros: int, now: int) -> DataFrame:
    """``admission_id, alert_micros``: each moment up to ``now`` by which there was no news for so long."""
    news = changes.select("admission_id", F.unix_micros("received_at").alias("received")).distinct()
    news = ordered_sequence(news.withColumn("day", F.floor(F.col("received") / DAY_MICROS)), ["admission_id"], "day", ["received"],
                            following={"next": "received"})
    due = F.col("received") + silent_micros
    return news.where((due <= now) & (F.col("next").isNull() | (F.col("next") > due))).select("admission_id", due.alias("alert_micros"))


def open_at_alert(silent: DataFrame, changes: DataFrame) -> DataFrame:
    """The alerts of stays that the latest change received by then leaves open."""
    image = ["op", "discharge_date", "patient_id", "department_id", "admission_date"]
    latest = (silent.join(changes, "admission_id").where(F.unix_micros("received_at") <= F.col("alert_micros"))
              .groupBy("admission_id", "alert_micros").agg(F.max(F.struct("changed_at", "change_id", *image)).alias("last")))
    return latest.where((F.col("last.op") != "DELETE") & F.col("last.discharge_date").isNull()).select(
        "admission_id", "alert_micros", "last.patient_id", "last.department_id",
        F.unix_date("last.admission_date").alias("admission_day"))


def update_overdue_alerts(batch: DataFrame, batch_id: int, alerts_dir: str, silent_micros: int, late_micros: int) -> None:
    """Land the batch, then write the alerts that fell due since the one before."""
    spark = batch.sparkSession
    clock = _read_log(spark, f"{alerts_dir}/clock", T.StructType.fromDDL(CLOCK))
    before = clock.where(F.col("batch_id") < batch_id).agg(F.max("now")).first()[0]
    if before is not None:
        batch = batch.where(F.unix_micros("received_at") >= before - late_micros)
    append_new_changes(batch, batch_id, f"{alerts_dir}/changes")
    newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
    now = max([t for t in (before, newest) if t is not None], default=None)
    if now is None:
        return
    known = chg.dedup_admission_changes(landed_changes(spark, f"{alerts_dir}/changes"))
    recent = known
    if before is not None:
        # A message that arrived late may have made an alert due before the last clock.
        recent = known.where(F.unix_micros("received_at") >= before - late_micros - silent_micros)
    given = _read_log(spark, f"{alerts_dir}/alerts", T.StructType.fromDDL(f"{ALERT}, batch_id long")).where(F.col("batch_id") < batch_id)
    silent = silent_stays(recent, silent_micros, now).join(given, ["admission_id", "alert_micros"], "left_anti")
    if before is not None:
        touched = batch.select("admission_id").distinct().withColumn("touched", F.lit(True))
        silent = silent.join(touched, "admission_id", "left").where((F.col("alert_micros") > before) | F.col("touched")).drop("touched")
    _write_batch(open_at_alert(silent, known), f"{alerts_dir}/alerts", batch_id)
    _write_batch(spark.createDataFrame([(now,)], "now long"), f"{alerts_dir}/clock", batch_id)


def stream_overdue_discharge_alerts(spark: SparkSession, feed_dir: str, alerts_dir: str, checkpoint_dir: str,
                                    days: int = 7, late_days: int = LATE_DAYS, files_per_batch: int | None = None) -> DataFrame:
    """Process what has arrived, continuing from the checkpoint, and return all alerts so far.

    An alert is due when an admission had news and then none for ``days`` days, once the
    feed has reached that moment, provided that its latest change leaves the stay open.
    News after an alert starts the wait again.  A message delivered again is no news.
    Files are expected in the order of ``received_at``; a message more than ``late_days``
    older than the newest one of earlier batches is left out.
    """
    _run(read_feed(spark, feed_dir, files_per_batch), checkpoint_dir, lambda batch, batch_id: (
        update_overdue_alerts(batch, batch_id, alerts_dir, days * DAY_MICROS, late_days * DAY_MICROS)))
    return read_overdue_alerts(spark, alerts_dir)


def read_overdue_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """One row per alert."""
    return _read_log(spark, f"{alerts_dir}/alerts", T.StructType.fromDDL(ALERT)).select(
        "admission_id", F.timestamp_micros("alert_micros").alias("alert_at"), "patient_id", "department_id",
        F.date_from_unix_date("admission_day").alias("admission_date"))

"""Admission KPIs as they stood at the end of each day of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.changes import dedup_admission_changes
from wardline.operators.departments import SITE_AND_NAME, attach_department

MEASURES = ["_rows", "_stays", "_stay_days", "_open"]


def replay_daily_admission_kpis(admissions: DataFrame, changes: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per day of the feed and (site, name) with at least one admission that day.

    Every version of an admission holds from one day to another, so it adds its
    measures on the first and takes them back on the last.  Running sums over
    these steps give all days at once, without building a state per day.
    """
    changes = dedup_admission_changes(changes).withColumn("_day", C.utc_date("changed_at"))
    first_day, last_day = changes.agg(F.min("_day")).scalar(), changes.agg(F.max("_day")).scalar()
    columns = ["department_id", "admission_date", "discharge_date"]
    last = changes.groupBy("admission_id", "_day").agg(
        F.max(F.struct("changed_at", "change_id", "op", *columns)).alias("_last"))
    following = F.lead("_day").over(Window.partitionBy("admission_id").orderBy("_day"))
    versions = (last.withColumn("_until", following).where(F.col("_last.op") != "DELETE")
                .select(*[F.col(f"_last.{c}") for c in columns], F.col("_day").alias("_from"), "_until"))
    changed = last.groupBy("admission_id").agg(F.min("_day").alias("_until"))
    stored = (admissions.distinct().join(changed, "admission_id", "left")
              .select(*columns, first_day.alias("_from"), "_until")
              .where(F.col("_until").isNull() | (F.col("_until") > F.col("_from"))))
    stay = C.length_of_stay_days()
    steps = (stored.unionByName(versions)
             .select("department_id", F.lit(1).alias("_rows"), stay.isNotNull().cast("int").alias("_stays"),
                     F.coalesce(stay, F.lit(0)).alias("_stay_days"), C.is_active_admission().alias("_open"),
                     F.explode(F.array(F.struct(F.col("_from").alias("day"), F.lit(1).alias("sign")),
                                       F.struct(F.col("_until").alias("day"), F.lit(-1).alias("sign")))).alias("_step"))
             .where(F.col("_step.day").isNotNull())
             .groupBy("department_id", F.col("_step.day").alias("kpi_date"))
             .agg(*[F.sum(F.col(m) * F.col("_step.sign")).alias(m) for m in MEASURES]))
    calendar = (departments.select(*SITE_AND_NAME).distinct()
                .select(*SITE_AND_NAME, F.explode(F.sequence(first_day, last_day)).alias("kpi_date")))
    daily = (attach_department(steps, departments).select(*SITE_AND_NAME, "kpi_date", *MEASURES)
             .unionByName(calendar, allowMissingColumns=True)
             .groupBy(*SITE_AND_NAME, "kpi_date").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]))
    upto = Window.partitionBy(*SITE_AND_NAME).orderBy("kpi_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(*SITE_AND_NAME, "kpi_date", *[F.sum(m).over(upto).alias(m) for m in MEASURES])
    return running.where(F.col("_rows") > 0).select(
        "kpi_date", *SITE_AND_NAME, F.col("_rows").alias("total_admissions"),
        F.when(F.col("_stays") > 0, F.col("_stay_days").cast("double") / F.col("_stays")).alias("avg_length_of_stay_days"),
        F.col("_open").alias("active_admissions"))


def store_kpi_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history by day and return the stored table; days written before are replaced."""
    (history.repartition("kpi_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kpi_date").parquet(path))
    return history.sparkSession.read.parquet(path).select(history.columns)

"""Stored monthly summaries of waits that answer quantiles for any span of months.

A summary is a KLL sketch: it has a fixed largest size, and sketches merge without
losing accuracy.  A question about a year reads twelve small rows for each group, not
the appointments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, attach_department
from wardline.sources import files

# Rank errors stay near 0.2 %; a sketch takes at most some tens of kilobytes.
SKETCH_SIZE = 2000


def store_monthly_waits(appointments: DataFrame, departments: DataFrame, path: str) -> DataFrame:
    """Write one summary per (site, name) and month of appointment; returns the stored table.

    Rows without a recorded wait or a known department are left out.
    """
    waits = appointments.where(F.col("waiting_days").isNotNull()).select(
        "department_id", C.month_start("appointment_date").alias("month"), F.col("waiting_days").cast("long").alias("wait"))
    summaries = attach_department(waits, departments).groupBy(*SITE_AND_NAME, "month").agg(
        F.count("wait").alias("appointments_with_wait"), F.kll_sketch_agg_bigint("wait", SKETCH_SIZE).alias("waits"))
    files.replace_parquet(summaries, path)
    return appointments.sparkSession.read.parquet(path)


def waiting_quantiles(summaries: DataFrame, period_start, *groups: str) -> DataFrame:
    """Median and 90th percentile wait per (site, name) and period.

    summaries: stored months, already limited to those asked for.  ``period_start``
    maps a month to the period it belongs to; further ``groups`` are kept.
    """
    merged = summaries.withColumn("period_start", period_start).groupBy(*SITE_AND_NAME, "period_start", *groups).agg(
        F.sum("appointments_with_wait").alias("appointments_with_wait"), F.kll_merge_agg_bigint("waits", SKETCH_SIZE).alias("waits"))
    return merged.select(
        *SITE_AND_NAME, "period_start", *groups, "appointments_with_wait",
        F.kll_sketch_get_quantile_bigint("waits", F.lit(0.5)).cast("int").alias("median_waiting_days"),
        F.kll_sketch_get_quantile_bigint("waits", F.lit(0.9)).cast("int").alias("p90_waiting_days"))


def waiting_quantiles_between(spark: SparkSession, path: str, first_month, last_month) -> DataFrame:
    """Quantiles of one span of whole months, both ends included."""
    first, last = C.as_date(first_month), C.as_date(last_month)
    return waiting_quantiles(spark.read.parquet(path).where(F.col("month").between(C.month_start(first), C.month_start(last))),
                             C.month_start(first))


def waiting_quantiles_of_calendar_periods(summaries: DataFrame) -> DataFrame:
    """Quantiles of every calendar month, quarter and year that has a recorded wait."""
    periods = F.array(*[F.struct(F.trunc("month", unit).alias("start"), F.lit(months).alias("period_months"))
                        for unit, months in (("month", 1), ("quarter", 3), ("year", 12))])
    return waiting_quantiles(summaries.select("*", F.explode(periods).alias("p")).select("*", "p.start", "p.period_months"),
                             F.col("start"), "period_months")

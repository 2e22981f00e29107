"""Approximate per-department statistics from mergeable sketches.

Each statistic is one aggregate whose partial state (a quantile summary or a
HyperLogLog++ register set) is built on the map side and merged after the
shuffle, so memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, attach_department
from wardline.operators.kpis import with_rank

# Quantile summaries with rank error 1/accuracy; 1/10000 is well inside 1%.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def length_of_stay_quantiles(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Discharged stays per (site, name) with approximate median and 90th percentile stay."""
    stays = attach_department(admissions.where(F.col("discharge_date").isNotNull()), departments, "inner")
    q = F.percentile_approx(C.length_of_stay_days(), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = stays.groupBy(*SITE_AND_NAME).agg(F.count(F.lit(1)).alias("discharged_admissions"), q.alias("_q"))
    return agg.select(*SITE_AND_NAME, "discharged_admissions",
                      F.col("_q")[0].cast("int").alias("median_length_of_stay_days"),
                      F.col("_q")[1].cast("int").alias("p90_length_of_stay_days"))


def waiting_days_quantiles(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Recorded waits per (site, name) with approximate 50th, 90th and 99th percentiles."""
    waits = attach_department(appointments.where(F.col("waiting_days").isNotNull()), departments, "inner")
    q = F.percentile_approx("waiting_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = waits.groupBy(*SITE_AND_NAME).agg(F.count(F.lit(1)).alias("appointments_with_wait"), q.alias("_q"))
    return agg.select(*SITE_AND_NAME, "appointments_with_wait",
                      F.col("_q")[0].cast("int").alias("p50_waiting_days"),
                      F.col("_q")[1].cast("int").alias("p90_waiting_days"),
                      F.col("_q")[2].cast("int").alias("p99_waiting_days"))


def approx_distinct_patients_by_department(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Admissions per (site, name) with an estimate of their distinct patient ids."""
    known = attach_department(admissions, departments, "inner")
    return known.groupBy(*SITE_AND_NAME).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("distinct_patients"))


def approx_top_diagnoses(admissions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent exact diagnosis codes, ranked by count.

    One aggregation pass: counts are combined per code on each map task
    before the shuffle, so the shuffle carries one row per code and task.
    The counts are exact, which meets any stated error bound.
    """
    counts = admissions.groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("admissions"))
    order = [F.desc("admissions"), F.asc("diagnosis_code")]
    return with_rank(counts, order, n).select("rank", "diagnosis_code", "admissions")

"""Department reports and gold KPI tables.

Admission and appointment measures are first aggregated per
``department_id`` (a partial aggregate on each map task), then attached to
departments and merged per (hospital_site, department_name).  Means are
carried as exact sums and counts so merging departments that share a site
and name gives the same mean as averaging their rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, roll_up_to_site_and_name


def _ratio(num: str, den: str):
    return (F.col(num).cast("double") / F.col(den)).cast("double")


def admissions_by_department_id(admissions: DataFrame) -> DataFrame:
    """Admission rows and open stays per ``department_id``, unknown ids included."""
    return admissions.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.count_if(F.col("discharge_date").isNull()).alias("active_admissions"))


def waiting_by_department_id(appointments: DataFrame, breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Appointment rows, 18-week breaches and mean wait per ``department_id``, unknown ids included."""
    return appointments.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("waiting_days") > breach_days).alias("over_18_week_waits"),
        F.avg("waiting_days").alias("avg_waiting_days"))


def _admission_partials(admissions: DataFrame) -> DataFrame:
    stay = C.length_of_stay_days()
    return admissions.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(stay.cast("long")).alias("_stay_sum"),
        F.count(stay).alias("_stay_n"),
        F.count_if(F.col("discharge_date").isNull()).alias("_open"))


def admission_kpis(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Admissions per (site, name): rows, mean length of stay of discharged rows, open stays.

    Facts with an unknown department are left out; departments sharing a
    site and name merge.  The mean is null when no row is discharged.
    """
    merged = roll_up_to_site_and_name(
        _admission_partials(admissions), departments,
        F.sum("_rows").alias("total_admissions"),
        F.sum("_stay_sum").alias("_stay_sum"),
        F.sum("_stay_n").alias("_stay_n"),
        F.sum("_open").alias("active_admissions"))
    return merged.select(
        *SITE_AND_NAME, "total_admissions",
        F.when(F.col("_stay_n") > 0, _ratio("_stay_sum", "_stay_n")).alias("avg_length_of_stay_days"),
        "active_admissions")


def admission_metrics(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """``admission_kpis`` sorted by site, then name (code-point order)."""
    return admission_kpis(admissions, departments).orderBy(*SITE_AND_NAME)


def _appointment_partials(appointments: DataFrame, breach_days: int) -> DataFrame:
    return appointments.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("waiting_days") > breach_days).alias("_breaches"),
        F.sum(F.col("waiting_days").cast("long")).alias("_wait_sum"),
        F.count("waiting_days").alias("_wait_n"),
        F.max("waiting_days").alias("_wait_max"))


def waiting_list_pressure_unsorted(appointments: DataFrame, departments: DataFrame,
                                   breach_days: int = C.BREACH_DAYS) -> DataFrame:
    merged = roll_up_to_site_and_name(
        _appointment_partials(appointments, breach_days), departments,
        F.sum("_rows").alias("total_appointments"),
        F.sum("_breaches").alias("patients_over_18_weeks"),
        F.sum("_wait_sum").alias("_wait_sum"),
        F.sum("_wait_n").alias("_wait_n"),
        F.max("_wait_max").alias("max_waiting_days"))
    return merged.select(
        *SITE_AND_NAME, "total_appointments", "patients_over_18_weeks",
        F.when(F.col("_wait_n") > 0, _ratio("_wait_sum", "_wait_n")).alias("avg_waiting_days"),
        F.col("max_waiting_days").cast("int").alias("max_waiting_days"))


def waiting_list_kpis(appointments: DataFrame, departments: DataFrame,
                      breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Appointments per (site, name): rows, waits over 18 weeks (rows, not patients), mean wait."""
    return waiting_list_pressure_unsorted(appointments, departments, breach_days).drop("max_waiting_days")


def waiting_list_pressure(appointments: DataFrame, departments: DataFrame,
                          breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """``waiting_list_kpis`` plus the longest wait, most breaches first."""
    return waiting_list_pressure_unsorted(appointments, departments, breach_days).orderBy(
        F.desc("patients_over_18_weeks"), *SITE_AND_NAME)


def top_waiting_list_pressure(appointments: DataFrame, departments: DataFrame, n: int = 10,
                              breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """The first ``n`` (site, name) pairs by breaches, ties by site then name, ranked from 1."""
    report = waiting_list_pressure_unsorted(appointments, departments, breach_days)
    return with_rank(report, [F.desc("patients_over_18_weeks"), *SITE_AND_NAME], n)


def with_rank(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column in front.

    The limit is applied first (a top-k sort on each partition), so the
    numbering window only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns).orderBy("rank")


def department_pressure_by_id(departments: DataFrame, admissions: DataFrame,
                              appointments: DataFrame,
                              breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """One row per department with its open stays, long waits, mean wait and pressure score.

    Facts are aggregated per department id before the two left joins, so no
    fact rows are joined to each other.  A department with no admissions (or
    no appointments) keeps nulls on that side, and then a null score.
    """
    adm = admissions_by_department_id(admissions)
    wait = waiting_by_department_id(appointments, breach_days)
    joined = (departments.select("department_id", *SITE_AND_NAME)
              .join(adm, "department_id", "left")
              .join(wait, "department_id", "left"))
    return joined.withColumn("department_pressure_score", C.pressure_score())


PRESSURE_COLUMNS = [*SITE_AND_NAME, "total_admissions", "active_admissions", "total_appointments",
                    "over_18_week_waits", "avg_waiting_days", "department_pressure_score"]


def department_pressure(departments: DataFrame, admissions: DataFrame, appointments: DataFrame,
                        breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Pressure per department, highest score first, nulls last."""
    scored = department_pressure_by_id(departments, admissions, appointments, breach_days)
    ordered = scored.orderBy(F.desc_nulls_last("department_pressure_score"), *SITE_AND_NAME,
                             "department_id")
    return ordered.select(*PRESSURE_COLUMNS)


def top_pressure_departments(departments: DataFrame, admissions: DataFrame,
                             appointments: DataFrame, n: int = 10,
                             breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """The ``n`` departments under most pressure, ranked from 1 (ties by site, name, id)."""
    scored = department_pressure_by_id(departments, admissions, appointments, breach_days)
    order = [F.desc_nulls_last("department_pressure_score"), *SITE_AND_NAME, "department_id"]
    top = scored.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *PRESSURE_COLUMNS).orderBy("rank")

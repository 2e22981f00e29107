"""Admission sequences per patient: history, readmission flags, rates and trends.

A patient's admissions are ordered by admission date, then admission id,
then discharge date (nulls last); the remaining columns only break ties
between rows that differ elsewhere, so the numbering is deterministic.  The
ordering runs through :func:`ordered_sequence`, which splits each patient's
sequence by admission date, so a patient with a very large number of stays
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.changes import dedup_admission_changes
from wardline.operators.departments import (
    SITE_AND_NAME,
    attach_department,
    known_departments_only,
    roll_up_to_site_and_name,
)
from wardline.operators.intervals import merge_intervals
from wardline.operators.sequence import ordered_sequence_with_copies

# Order of a patient's admissions after the admission date.
ADMISSION_ORDER = ["admission_id", "discharge_date", "department_id", "admission_type", "diagnosis_code"]


def sequence_admissions(admissions: DataFrame, *, position: str | None = None,
                        previous_discharge: str | None = "previous_discharge_date") -> DataFrame:
    """Number each patient's admissions and attach the previous row's discharge date.

    The previous discharge is that of the row just before, null for a first
    stay or after an open stay (no earlier discharge is looked for).  Exact
    repeated rows each take their own position.
    """
    previous = {previous_discharge: "discharge_date"} if previous_discharge else None
    order = [c for c in ADMISSION_ORDER if c in admissions.columns]
    return ordered_sequence_with_copies(admissions, ["patient_id"], "admission_date", order,
                                        position=position, previous=previous)


# What a readmission flag depends on; reports add the columns they group by.
STAY_COLUMNS = ["patient_id", "admission_id", "admission_date", "discharge_date", "department_id"]


def flagged_admissions(admissions: DataFrame, departments: DataFrame, days: int = C.READMISSION_DAYS,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Admissions with a known department, the previous discharge, gap and flag.

    Unknown departments leave before sequencing; the sequence spans all
    departments, and a readmission belongs to the later stay.  Only the
    columns of the stay and those in ``keep`` are shuffled and returned.
    """
    known = known_departments_only(admissions.select(*STAY_COLUMNS, *keep), departments)
    seq = sequence_admissions(known)
    gap = F.datediff("admission_date", "previous_discharge_date")
    return (seq.withColumn("days_since_previous_discharge", gap)
            .withColumn("is_30_day_readmission", C.is_readmission(gap, days)))


READMISSION_FLAG_COLUMNS = ["admission_id", "patient_id", *SITE_AND_NAME, "admission_date", "discharge_date",
                            "previous_discharge_date", "days_since_previous_discharge", "is_30_day_readmission"]


def readmission_flags(admissions: DataFrame, departments: DataFrame,
                      days: int = C.READMISSION_DAYS) -> DataFrame:
    """Flagged admissions with their department's site and name."""
    flags = flagged_admissions(admissions, departments, days)
    return attach_department(flags, departments, "inner").select(*READMISSION_FLAG_COLUMNS)


def readmission_rate(admissions: DataFrame, departments: DataFrame,
                     days: int = C.READMISSION_DAYS) -> DataFrame:
    """30-day readmission rate per (site, name), highest first.

    The denominator is every admission with a known department.
    """
    flags = flagged_admissions(admissions, departments, days)
    per_id = flags.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("is_30_day_readmission").cast("long").alias("_re"))
    merged = roll_up_to_site_and_name(
        per_id, departments,
        F.sum("_rows").alias("total_admissions"),
        F.sum("_re").alias("readmissions_30_day"))
    rate = F.lit(100.0) * F.col("readmissions_30_day") / F.col("total_admissions")
    return (merged.select(*SITE_AND_NAME, "total_admissions", "readmissions_30_day",
                          rate.cast("double").alias("readmission_rate_percent"))
            .orderBy(F.desc("readmission_rate_percent"), *SITE_AND_NAME))


def readmission_trend_by_month(admissions: DataFrame, departments: DataFrame,
                               days: int = C.READMISSION_DAYS) -> DataFrame:
    """Admissions and 30-day readmissions per month of the (later) admission, all departments."""
    flags = flagged_admissions(admissions, departments, days)
    monthly = flags.groupBy(C.month_start("admission_date").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.sum("is_30_day_readmission").cast("long").alias("readmissions_30_day"))
    rate = F.lit(100.0) * F.col("readmissions_30_day") / F.col("total_admissions")
    return monthly.select("admission_month", "total_admissions", "readmissions_30_day",
                          rate.cast("double").alias("readmission_rate_percent"))


def patient_admission_history(admissions: DataFrame, patients: DataFrame,
                              departments: DataFrame) -> DataFrame:
    """Every admission of a known patient in a known department, numbered in date order.

    Columns: the patient's national number as stored, the department's site
    and name, the position in the patient's sequence, the previous row's
    discharge and the gap since it (negative for overlapping stays).
    Patient records are not deduplicated here: facts keep their own ids.
    """
    known = known_departments_only(admissions, departments)
    seq = attach_department(sequence_admissions(known, position="admission_sequence"), departments, "inner")
    with_patient = seq.join(patients.select("patient_id", "nhs_number"), "patient_id", "inner")
    return (with_patient.select(
        "patient_id", "nhs_number", "admission_id", *SITE_AND_NAME, "admission_date",
        "discharge_date", "admission_sequence", "previous_discharge_date",
        F.datediff("admission_date", "previous_discharge_date").alias("days_since_previous_discharge"))
        .orderBy("patient_id", "admission_sequence"))


def readmission_rate_by_diagnosis(admissions: DataFrame, departments: DataFrame,
                                  days: int = C.READMISSION_DAYS) -> DataFrame:
    """30-day readmissions per exact diagnosis code of the later stay, highest rate first."""
    flags = flagged_admissions(admissions, departments, days, keep=("diagnosis_code",))
    per_code = flags.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.sum("is_30_day_readmission").cast("long").alias("readmissions_30_day"))
    rate = F.lit(100.0) * F.col("readmissions_30_day") / F.col("total_admissions")
    return (per_code.select("diagnosis_code", "total_admissions", "readmissions_30_day",
                            rate.cast("double").alias("readmission_rate_percent"))
            .orderBy(F.desc("readmission_rate_percent"), "diagnosis_code"))


def spell_readmission_rate(admissions: DataFrame, departments: DataFrame,
                           days: int = C.READMISSION_DAYS) -> DataFrame:
    """30-day readmission rate between continuous spells per (site, name), highest first.

    A spell belongs to the department of its first stay.  Spells with an
    unknown department are not counted but still precede others.  A patient has
    about as many spells as days at most, so the window over them is bounded by
    the calendar.
    """
    stays = admissions.select("patient_id", "admission_id", "admission_date", "discharge_date", "department_id").distinct()
    spells = merge_intervals(stays, ["patient_id"], "admission_date", "discharge_date",
                             ["admission_id", "discharge_date", "department_id"], "admission_id", first="department_id")
    before = F.lag("run_end").over(Window.partitionBy("patient_id").orderBy("run"))
    per_id = (spells.select(F.col("first_member").alias("department_id"),
                            C.is_readmission(F.datediff("run_start", before), days).alias("_again"))
              .groupBy("department_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_again").cast("long").alias("_re")))
    merged = roll_up_to_site_and_name(per_id, departments, F.sum("_rows").alias("total_spells"),
                                      F.sum("_re").alias("readmissions_30_day"))
    rate = F.lit(100.0) * F.col("readmissions_30_day") / F.col("total_spells")
    return (merged.select(*SITE_AND_NAME, "total_spells", "readmissions_30_day",
                          rate.cast("double").alias("readmission_rate_percent"))
            .orderBy(F.desc("readmission_rate_percent"), *SITE_AND_NAME))


def readmission_alerts(admissions: DataFrame, changes: DataFrame, days: int = C.READMISSION_DAYS) -> DataFrame:
    """New admissions whose patient left hospital, from another admission, 0 to ``days`` days before.

    Every discharge date of an admission or a change counts, whatever later
    changes say.  Returns one row per INSERT change with the latest such
    discharge.  Discharges are reduced to one row per patient and day and met
    through blocks of days, so a patient with very many stays gives no more
    pairs than there are days in reach.
    """
    changes = dedup_admission_changes(changes)
    columns = ["patient_id", "admission_id", "discharge_date"]
    discharges = (admissions.select(*columns).unionByName(changes.select(*columns))
                  .where(F.col("discharge_date").isNotNull() & F.col("patient_id").isNotNull())
                  .groupBy("patient_id", "discharge_date")
                  .agg(F.min("admission_id").alias("_lowest"), F.max("admission_id").alias("_highest")))
    width = days + 1

    def block(day):
        return F.floor(F.unix_date(day) / F.lit(width))

    reach = discharges.withColumn("_block", F.explode(F.array(block("discharge_date"), block("discharge_date") + 1)))
    inserts = (changes.where((F.col("op") == "INSERT") & F.col("admission_date").isNotNull())
               .select("change_id", "admission_id", "patient_id", "department_id", "admission_date",
                       block("admission_date").alias("_block")))
    gap = F.datediff("admission_date", "discharge_date")
    other = (F.col("_lowest") != F.col("admission_id")) | (F.col("_highest") != F.col("admission_id"))
    return (inserts.join(reach, ["patient_id", "_block"]).where(gap.between(0, days) & other)
            .groupBy("change_id", "admission_id", "patient_id", "department_id", "admission_date")
            .agg(F.max("discharge_date").alias("previous_discharge_date")))

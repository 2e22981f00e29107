"""Patient records: deduplication, age, demographics and per-patient summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.kpis import with_rank

PATIENT_COLUMNS = ["patient_id", "nhs_number", "gender", "date_of_birth", "postcode"]


def dedup_patients(patients: DataFrame) -> DataFrame:
    """One record per exact ``nhs_number``: the one with the lowest ``patient_id``.

    Written as a ``min`` over a struct led by ``patient_id``, which Spark
    aggregates partially on each map task, so a national number shared by a
    very large number of records never gathers in one task.  Facts are not
    remapped to the kept record.  Idempotent.
    """
    rest = [c for c in PATIENT_COLUMNS if c != "nhs_number"]
    kept = patients.groupBy("nhs_number").agg(F.min(F.struct(*rest)).alias("_kept"))
    return kept.select(*[(F.col("_kept").getField(c) if c != "nhs_number" else F.col(c)).alias(c)
                         for c in PATIENT_COLUMNS])


def silver_patients(patients: DataFrame, as_of) -> DataFrame:
    """Deduplicated patients with ``age`` in whole years as of ``as_of``."""
    return dedup_patients(patients).withColumn("age", C.age_in_years(as_of))


def patient_age_bands(patients: DataFrame, as_of, bands=C.AGE_BANDS) -> DataFrame:
    """Age and age band of every deduplicated patient (null band outside every band)."""
    aged = silver_patients(patients, as_of)
    return aged.select("patient_id", "age", C.age_band("age", bands).alias("age_band"))


def patient_demographics(patients: DataFrame, as_of, bands=C.AGE_BANDS) -> DataFrame:
    """Deduplicated patients per gender and age band, every band shown for every gender.

    One aggregate per (gender, band), unbanded records included, feeds both
    the list of genders and the counts, so a gender whose records all lack
    a band still shows four zero rows.  The grid is built by exploding the
    band labels per gender, not by a cross join.
    """
    return demographics_of_distinct(dedup_patients(patients), as_of, bands)


def demographics_of_distinct(patients: DataFrame, as_of, bands=C.AGE_BANDS) -> DataFrame:
    """The same for patients that are deduplicated already, such as the silver table."""
    aged = patients.select("gender", "patient_id", C.age_band(C.age_in_years(as_of), bands).alias("age_band"))
    counts = aged.groupBy("gender", "age_band").agg(F.count("patient_id").alias("patient_count"))
    labels = F.array(*[F.lit(label) for _, _, label in bands])
    grid = counts.select("gender").distinct().select("gender", F.explode(labels).alias("age_band"))
    banded = counts.where(F.col("age_band").isNotNull())
    return (grid.join(banded, ["gender", "age_band"], "left")
            .select("gender", "age_band",
                    F.coalesce(F.col("patient_count"), F.lit(0).cast("long")).alias("patient_count")))


def duplicate_nhs_numbers(patients: DataFrame) -> DataFrame:
    """National numbers held by two or more records, with their ids ascending and the kept id.

    The id list is the output itself, so it is as long as the number of
    records sharing the number.
    """
    grouped = patients.groupBy("nhs_number").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.array_sort(F.collect_list("patient_id")).alias("patient_ids"),
        F.min("patient_id").alias("kept_patient_id"))
    return grouped.where(F.col("record_count") > 1).select(
        "nhs_number", "record_count", "patient_ids", "kept_patient_id")


def patient_activity_summary(patients: DataFrame, admissions: DataFrame, appointments: DataFrame,
                             breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """One row per patient record: distinct admissions, open ones, last admission, appointments, long waits.

    Each fact table is reduced to one row per (patient, fact id) and then
    to one row per patient before joining the patient table, so no fact
    rows meet each other in a join.
    """
    adm_ids = admissions.groupBy("patient_id", "admission_id").agg(
        F.max(F.col("discharge_date").isNull().cast("int")).alias("_open"),
        F.max("admission_date").alias("_last"))
    adm = adm_ids.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("_open").cast("long").alias("open_admissions"),
        F.max("_last").alias("last_admission_date"))
    apt_ids = appointments.groupBy("patient_id", "appointment_id").agg(
        F.max((F.col("waiting_days") > breach_days).cast("int")).alias("_long"))
    apt = apt_ids.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.coalesce(F.sum("_long"), F.lit(0)).cast("long").alias("long_waits"))
    joined = (patients.select("patient_id", "nhs_number")
              .join(adm, "patient_id", "left")
              .join(apt, "patient_id", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "patient_id", "nhs_number",
        F.coalesce("admissions", zero).alias("admissions"),
        F.coalesce("open_admissions", zero).alias("open_admissions"),
        "last_admission_date",
        F.coalesce("appointments", zero).alias("appointments"),
        F.coalesce("long_waits", zero).alias("long_waits"))


def top_patients_by_admissions(admissions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` patient ids with most distinct admissions, ties by patient id, ranked from 1."""
    per_patient = (admissions.select("patient_id", "admission_id").distinct()
                   .groupBy("patient_id").agg(F.count(F.lit(1)).alias("admissions")))
    return with_rank(per_patient, [F.desc("admissions"), F.asc("patient_id")], n)


def facts_under_kept_patient(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions or appointments with the patient id that deduplication keeps.

    ``recorded_patient_id`` is the id as stored.  Ids that are kept, or that no
    patient has, stay.  Only records that lose their id take part in the join.
    """
    kept = patients.groupBy("nhs_number").agg(F.min("patient_id").alias("_kept"))
    moved = (patients.join(kept, "nhs_number").where(F.col("patient_id") != F.col("_kept"))
             .select(F.col("patient_id").alias("_recorded"), "_kept"))
    return facts.join(moved, facts["patient_id"] == moved["_recorded"], "left").select(
        *[F.coalesce("_kept", "patient_id").alias(c) if c == "patient_id" else F.col(c) for c in facts.columns],
        F.col("patient_id").alias("recorded_patient_id"))

"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the source tables as Parquet
(``departments``, ``patients``, ``admissions``, ``appointments`` and the
``admission_changes`` feed).  Each function reads what it needs and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.

Date parameters default to ``EXTRACT_DAY``, the day the source snapshot was
taken; pass another day to report as of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import (activity, anonymity, approximate, change_points, changes as chg, dependencies, intervals,
                                kpi_history, kpis, linkage, pathways, quality, survival)
from wardline.operators import departments as dep
from wardline.operators import patients as pat
from wardline.operators import readmissions as readm
from wardline import schemas
from wardline.plans import changes as change_jobs
from wardline.plans import layers, refresh, release, waiting_summaries
from wardline.session import new_work_dir
from wardline.sources import files
from wardline.sources import tables as T

# The day the operational snapshot was extracted; the default "as of" day.
EXTRACT_DAY = dt.date(2025, 3, 31)


def admission_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Gold table: admissions per site and department name with mean stay and open stays."""
    return kpis.admission_kpis(T.admissions(spark, root), T.departments(spark, root))


def admission_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Admission metrics per site and department name, sorted by site then name."""
    return kpis.admission_metrics(T.admissions(spark, root), T.departments(spark, root))


def waiting_list_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Gold table: appointments per site and department name with 18-week breaches and mean wait."""
    return kpis.waiting_list_kpis(T.appointments(spark, root), T.departments(spark, root))


def waiting_list_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Waiting-list pressure per site and department name, most breaches first."""
    return kpis.waiting_list_pressure(T.appointments(spark, root), T.departments(spark, root))


def top_waiting_list_pressure(spark: SparkSession, root: str) -> DataFrame:
    """The ten site and department pairs with most 18-week breaches, ranked."""
    return kpis.top_waiting_list_pressure(T.appointments(spark, root), T.departments(spark, root))


def department_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Pressure score per department row, highest first."""
    return kpis.department_pressure(T.departments(spark, root), T.admissions(spark, root),
                                    T.appointments(spark, root))


def top_pressure_departments(spark: SparkSession, root: str) -> DataFrame:
    """The ten departments under most pressure, ranked."""
    return kpis.top_pressure_departments(T.departments(spark, root), T.admissions(spark, root),
                                         T.appointments(spark, root))


def admissions_by_department_id(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and open stays per department id, unknown ids included."""
    return kpis.admissions_by_department_id(T.admissions(spark, root))


def waiting_by_department_id(spark: SparkSession, root: str) -> DataFrame:
    """Appointments, breaches and mean wait per department id, unknown ids included."""
    return kpis.waiting_by_department_id(T.appointments(spark, root))


def admissions_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every admission with its department's site, name and specialty."""
    return dep.admissions_enriched(T.admissions(spark, root), T.departments(spark, root))


def appointments_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment with its department's site, name and specialty."""
    return dep.appointments_enriched(T.appointments(spark, root), T.departments(spark, root))


def department_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Site and name pairs shared by several department ids."""
    return dep.department_key_collisions(T.departments(spark, root))


def dedup_patients(spark: SparkSession, root: str) -> DataFrame:
    """One patient record per national number, the lowest patient id."""
    return pat.dedup_patients(T.patients(spark, root))


def silver_patients(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Deduplicated patients with their age as of ``as_of``."""
    return pat.silver_patients(T.patients(spark, root), as_of)


def patient_age_bands(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Age and age band of every deduplicated patient as of ``as_of``."""
    return pat.patient_age_bands(T.patients(spark, root), as_of)


def patient_demographics(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Gold table: deduplicated patients per gender and age band."""
    return pat.patient_demographics(T.patients(spark, root), as_of)


def duplicate_nhs_numbers(spark: SparkSession, root: str) -> DataFrame:
    """National numbers held by several patient records."""
    return pat.duplicate_nhs_numbers(T.patients(spark, root))


def patient_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient record: admissions, open stays, last admission, appointments, long waits."""
    return pat.patient_activity_summary(T.patients(spark, root), T.admissions(spark, root),
                                        T.appointments(spark, root))


def top_patients_by_admissions(spark: SparkSession, root: str) -> DataFrame:
    """The hundred patient ids with most distinct admissions, ranked."""
    return pat.top_patients_by_admissions(T.admissions(spark, root))


def readmission_flags(spark: SparkSession, root: str) -> DataFrame:
    """Admissions with a known department flagged as 30-day readmissions."""
    return readm.readmission_flags(T.admissions(spark, root), T.departments(spark, root))


def readmission_rate(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate per site and department name, highest first."""
    return readm.readmission_rate(T.admissions(spark, root), T.departments(spark, root))


def readmission_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmissions per month of the later admission."""
    return readm.readmission_trend_by_month(T.admissions(spark, root), T.departments(spark, root))


def patient_admission_history(spark: SparkSession, root: str) -> DataFrame:
    """Every admission of a known patient, numbered, with the previous discharge and gap."""
    return readm.patient_admission_history(T.admissions(spark, root), T.patients(spark, root),
                                           T.departments(spark, root))


def silver_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Every admission row with its length of stay."""
    return activity.silver_admissions(T.admissions(spark, root))


def silver_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment row with its 18-week breach flag."""
    return activity.silver_appointments(T.appointments(spark, root))


def admission_stay_flags(spark: SparkSession, root: str) -> DataFrame:
    """Admissions with a known department, their stay length and open flag."""
    return activity.admission_stay_flags(T.admissions(spark, root), T.departments(spark, root))


def appointment_wait_flags(spark: SparkSession, root: str) -> DataFrame:
    """Appointments with a known department and a 0/1 breach flag."""
    return activity.appointment_wait_flags(T.appointments(spark, root), T.departments(spark, root))


def monthly_admissions_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, discharges and mean stay per site, name and month."""
    return activity.monthly_admissions_by_department(T.admissions(spark, root), T.departments(spark, root))


def appointment_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Appointments and mean wait per site, name and exact status."""
    return activity.appointment_status_summary(T.appointments(spark, root), T.departments(spark, root))


def breach_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """18-week breaches per site, name and month."""
    return activity.breach_trend_by_month(T.appointments(spark, root), T.departments(spark, root))


def dna_rate_by_department(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Share of appointments up to ``as_of`` not attended, per site and name."""
    return activity.dna_rate_by_department(T.appointments(spark, root), T.departments(spark, root), as_of)


def future_waiting_list(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Appointments scheduled after ``as_of`` per site and name."""
    return activity.future_waiting_list(T.appointments(spark, root), T.departments(spark, root), as_of)


def long_stay_inpatients(spark: SparkSession, root: str, as_of=EXTRACT_DAY, min_days: int = 21) -> DataFrame:
    """Stays open on ``as_of`` that began at least ``min_days`` earlier."""
    return activity.long_stay_inpatients(T.admissions(spark, root), as_of, min_days)


def length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile stay per site and name."""
    return approximate.length_of_stay_quantiles(T.admissions(spark, root), T.departments(spark, root))


def waiting_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile wait per site and name."""
    return approximate.waiting_days_quantiles(T.appointments(spark, root), T.departments(spark, root))


def approx_distinct_patients_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and estimated distinct patients per site and name."""
    return approximate.approx_distinct_patients_by_department(T.admissions(spark, root),
                                                              T.departments(spark, root))


def approx_top_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent diagnosis codes, ranked."""
    return approximate.approx_top_diagnoses(T.admissions(spark, root))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and null cells of each source table."""
    return quality.table_shapes(T.source_tables(spark, root))


def duplicate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeats of each source table."""
    return quality.duplicate_row_counts(T.source_tables(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of every source table."""
    return quality.null_counts(T.source_tables(spark, root))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are null or held by several rows."""
    return quality.primary_key_violations(T.source_tables(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null in a required column."""
    return quality.not_null_violations(T.source_tables(spark, root))


def max_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared length."""
    return quality.max_length_violations(T.source_tables(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and ids whose department or patient id matches nothing."""
    return quality.orphan_references(T.admissions(spark, root), T.appointments(spark, root),
                                     T.patients(spark, root), T.departments(spark, root))


def dedup_admission_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with each change once (first received copy)."""
    return chg.dedup_admission_changes(T.admission_changes(spark, root))


def admission_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change as a version of its admission with its valid span."""
    return chg.admission_change_history(T.admission_changes(spark, root))


def late_change_report(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of change: changes, late ones, re-delivered ones, longest delay."""
    return chg.late_change_report(T.admission_changes(spark, root), late_after_seconds)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Admission ids inserted, deleted or updated by applying the change feed."""
    admissions = T.admissions(spark, root)
    after = chg.merge_admission_changes(admissions, T.admission_changes(spark, root))
    return chg.snapshot_diff(admissions, after)


def admission_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's overlapping or back-to-back admissions merged into spells."""
    return intervals.admission_spells(T.admissions(spark, root))


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one patient's admissions that share a day."""
    return intervals.overlapping_stays(T.admissions(spark, root))


def daily_bed_occupancy(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Midnight census per department and day (default: the admission-date span)."""
    return intervals.daily_bed_occupancy(T.admissions(spark, root), T.departments(spark, root),
                                         from_date, to_date)


def merge_admission_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the admissions snapshot and store the merged table."""
    target = new_work_dir(spark, "merged-admissions")
    return change_jobs.merge_changes_into_table(spark, T.admissions(spark, root),
                                                T.admission_changes(spark, root), target)


def quarantine_invalid_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store valid and quarantined admissions and appointments; list the quarantined rows."""
    out = new_work_dir(spark, "quarantine")
    facts = {"admissions": T.admissions(spark, root), "appointments": T.appointments(spark, root)}
    return change_jobs.quarantine_facts(spark, facts, T.patients(spark, root), T.departments(spark, root), out)


def extract_source_to_raw(spark: SparkSession, root: str, load_date=EXTRACT_DAY) -> DataFrame:
    """Land the four source tables as dated CSV snapshots in a new raw folder."""
    raw = new_work_dir(spark, "raw")
    return layers.extract_source_to_raw(spark, T.source_tables(spark, root), raw, load_date)


def _landed(spark: SparkSession, root: str, load_date) -> str:
    work = new_work_dir(spark, "refresh")
    layers.extract_source_to_raw(spark, T.source_tables(spark, root), f"{work}/raw", load_date)
    return work


def raw_extract_validation_report(spark: SparkSession, root: str, load_date=EXTRACT_DAY) -> DataFrame:
    """Extract the source tables to raw CSV, then profile the extracts into the validation report."""
    work = _landed(spark, root, load_date)
    return layers.raw_extract_validation_report(spark, f"{work}/raw", load_date,
                                                f"{work}/reports/raw_extract_validation_report")


def raw_to_bronze(spark: SparkSession, root: str, load_date=EXTRACT_DAY) -> DataFrame:
    """Extract the source tables to raw CSV, then load that date's snapshots into bronze."""
    work = _landed(spark, root, load_date)
    return layers.raw_to_bronze(spark, f"{work}/raw", f"{work}/bronze", load_date)


def _bronze(spark: SparkSession, root: str, load_date) -> str:
    work = _landed(spark, root, load_date)
    layers.raw_to_bronze(spark, f"{work}/raw", f"{work}/bronze", load_date)
    return work


def bronze_to_silver(spark: SparkSession, root: str, load_date=EXTRACT_DAY, as_of=EXTRACT_DAY) -> DataFrame:
    """Run extract and bronze, then refine bronze into the silver tables."""
    work = _bronze(spark, root, load_date)
    return layers.bronze_to_silver(spark, f"{work}/bronze", f"{work}/silver", as_of)


def silver_to_gold(spark: SparkSession, root: str, load_date=EXTRACT_DAY, as_of=EXTRACT_DAY) -> DataFrame:
    """Run extract, bronze and silver, then build and store the three gold tables."""
    work = _bronze(spark, root, load_date)
    layers.bronze_to_silver(spark, f"{work}/bronze", f"{work}/silver", as_of)
    return layers.silver_to_gold(spark, f"{work}/silver", f"{work}/gold", as_of)


def daily_refresh_run(spark: SparkSession, root: str, load_date=EXTRACT_DAY, as_of=EXTRACT_DAY) -> DataFrame:
    """The whole daily refresh from the source tables into a new storage folder, gold published."""
    work = new_work_dir(spark, "daily-refresh")
    return refresh.daily_refresh_run(spark, T.source_tables(spark, root), work, load_date, as_of,
                                     publish_root=f"{work}/published/gold")


def parse_extract_dates(spark: SparkSession, root: str, load_date=EXTRACT_DAY) -> DataFrame:
    """Extract admissions to raw CSV, read every column back as text, and type it strictly."""
    raw = new_work_dir(spark, "raw")
    admissions = T.admissions(spark, root)
    files.land_raw_snapshot(admissions, raw, "admissions", load_date)
    columns = [f.name for f in schemas.ADMISSIONS.fields]
    text = files.csv_text_scan(spark, files.snapshot_path(raw, "admissions", load_date), columns)
    return files.parse_text_extract(text, schemas.ADMISSIONS)


def csv_inferred_scan(spark: SparkSession, root: str, load_date=EXTRACT_DAY) -> DataFrame:
    """Land the source tables as CSV and report the type inferred for each column on reading back."""
    work = _landed(spark, root, load_date)
    rows = []
    for table in schemas.SOURCE_TABLE_ORDER:
        inferred = files.csv_scan(spark, files.snapshot_path(f"{work}/raw", table, load_date))
        for i, field in enumerate(inferred.schema.fields):
            declared = schemas.SOURCE_TABLES[table][field.name].dataType.simpleString()
            rows.append((table, i + 1, field.name, field.dataType.simpleString(), declared))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, inferred_type string, declared_type string")


def readmission_rate_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmissions per diagnosis code of the later stay."""
    return readm.readmission_rate_by_diagnosis(T.admissions(spark, root), T.departments(spark, root))


def emergency_admission_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of admissions of type Emergency per site and name."""
    return activity.emergency_admission_share(T.admissions(spark, root), T.departments(spark, root))


def bed_days_by_department_month(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Occupied bed-days per department and month (default: the admission-date span)."""
    return intervals.bed_days_by_department_month(T.admissions(spark, root), T.departments(spark, root),
                                                  from_date, to_date)


def spell_readmission_rate(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate between continuous spells per site and name, highest first."""
    return readm.spell_readmission_rate(T.admissions(spark, root), T.departments(spark, root))


def bed_occupancy_rate(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Midnight census per department and day as a share of its open beds."""
    return intervals.bed_occupancy_rate(T.admissions(spark, root), T.departments(spark, root),
                                        T.read_table(spark, root, "wards"), from_date, to_date)


def patient_flow_between_departments(spark: SparkSession, root: str) -> DataFrame:
    """Moves between departments within hospital spells."""
    return intervals.patient_flow_between_departments(T.admissions(spark, root))


def follow_up_after_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Every discharge with the patient's first attended appointment on a later day."""
    return activity.follow_up_after_discharge(T.admissions(spark, root), T.appointments(spark, root))


def diagnosis_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis categories that occur together in patients, with their lift."""
    return activity.diagnosis_cooccurrence(T.admissions(spark, root))


def activity_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity per department with all subtotals."""
    return activity.activity_dashboard(T.admissions(spark, root), T.appointments(spark, root), T.departments(spark, root))


def replay_daily_admission_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Admission KPIs at the end of each day of the change feed, stored as a history table."""
    history = kpi_history.replay_daily_admission_kpis(T.admissions(spark, root), T.admission_changes(spark, root),
                                                      T.departments(spark, root))
    return kpi_history.store_kpi_history(history, new_work_dir(spark, "kpi-history"))


def pseudonymised_release(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Store a research copy of the patient data without direct identifiers; returns its admissions."""
    return release.pseudonymised_release(T.patients(spark, root), T.admissions(spark, root), T.appointments(spark, root),
                                         new_work_dir(spark, "release"), secret)


def copy_patients_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Copy the patients table alone to a new raw folder and read the copy back."""
    return layers.copy_patients_to_raw(T.patients(spark, root), new_work_dir(spark, "raw"))


def report_day_default(spark: SparkSession, root: str) -> DataFrame:
    """The day and the number of rows of every report that takes a day, run without one."""
    reports = [patient_demographics, silver_patients, patient_age_bands, dna_rate_by_department, future_waiting_list,
               long_stay_inpatients]
    return quality.union_all([
        report(spark, root).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(report.__name__).alias("query_name"), F.lit(EXTRACT_DAY).alias("as_of"), "row_count")
        for report in reports])


def length_of_stay_survival(spark: SparkSession, root: str, as_of=EXTRACT_DAY) -> DataFrame:
    """Share of patients still in hospital after each number of days per site and name, open stays included."""
    return survival.length_of_stay_survival(T.admissions(spark, root), T.departments(spark, root), as_of)


def waiting_quantiles_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store monthly summaries of waits and answer every month, quarter and year from them."""
    summaries = waiting_summaries.store_monthly_waits(T.appointments(spark, root), T.departments(spark, root),
                                                      f"{new_work_dir(spark, 'waits')}/monthly")
    return waiting_summaries.waiting_quantiles_of_calendar_periods(summaries)


def k_anonymous_release(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Patient records coarsened until at least ``k`` share every combination."""
    return anonymity.k_anonymous_release(T.patients(spark, root), T.admissions(spark, root), k)


def probable_same_patient(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of patient records that probably belong to one person."""
    return linkage.probable_same_patient(T.patients(spark, root))


def did_not_attend_after_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Discharges per site and name whose patient missed the next appointment."""
    return activity.did_not_attend_after_discharge(T.admissions(spark, root), T.appointments(spark, root), T.departments(spark, root))


def facts_under_kept_patient(spark: SparkSession, root: str) -> DataFrame:
    """Store admissions and appointments under the patient ids that deduplication keeps; returns the admissions."""
    out, patients = new_work_dir(spark, "facts"), T.patients(spark, root)
    for name in ("appointments", "admissions"):
        files.parquet_sink(pat.facts_under_kept_patient(T.read_table(spark, root, name), patients), out, name)
    return files.parquet_scan(spark, out, "admissions")


def care_pathway_matches(spark: SparkSession, root: str) -> DataFrame:
    """Emergency stays followed by two missed appointments and another emergency stay."""
    return pathways.care_pathway_matches(T.admissions(spark, root), T.appointments(spark, root))


def waiting_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Periods of months with one level of waiting per site and name."""
    return change_points.waiting_change_points(T.appointments(spark, root), T.departments(spark, root))


def discovered_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Minimal keys and column dependencies that hold in the source tables."""
    return dependencies.discovered_dependencies(spark, {name: T.read_table(spark, root, name) for name in schemas.SOURCE_TABLE_ORDER})

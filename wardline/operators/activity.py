"""Row-level flags and trend reports over admissions and appointments.

Trend reports group by department id and period first, then attach the
department's site and name and merge departments sharing them, so only
partial aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, attach_department, roll_up_to_site_and_name
from wardline.operators.quality import union_all


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def silver_admissions(admissions: DataFrame) -> DataFrame:
    """Every admission row, nothing cleaned, with its length of stay in days."""
    return admissions.withColumn("length_of_stay_days", C.length_of_stay_days())


def silver_appointments(appointments: DataFrame, breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Every appointment row, nothing cleaned, with a boolean 18-week breach flag."""
    return appointments.withColumn("over_18_weeks", C.over_18_weeks(days=breach_days))


def admission_stay_flags(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Admissions with a known department: site, name, length of stay and a 0/1 open flag."""
    joined = attach_department(admissions, departments, "inner")
    return joined.select(
        "admission_id", "patient_id", "department_id", *SITE_AND_NAME, "admission_date",
        "discharge_date", C.length_of_stay_days().alias("length_of_stay_days"),
        C.is_active_admission().alias("is_active_admission"))


def appointment_wait_flags(appointments: DataFrame, departments: DataFrame,
                           breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Appointments with a known department: site, name and a 0/1 18-week breach flag."""
    joined = attach_department(appointments, departments, "inner")
    return joined.select(
        "appointment_id", "patient_id", "department_id", *SITE_AND_NAME, "appointment_date",
        "status", "waiting_days",
        C.over_18_weeks(days=breach_days).cast("int").alias("over_18_weeks"))


def monthly_admissions_by_department(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Admissions, discharges and mean stay per (site, name) and month of admission."""
    stay = C.length_of_stay_days()
    per_id = admissions.groupBy("department_id", C.month_start("admission_date").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("discharge_date").alias("_discharged"),
        F.sum(stay.cast("long")).alias("_stay_sum"))
    merged = attach_department(per_id, departments, "inner").groupBy(*SITE_AND_NAME, "admission_month").agg(
        F.sum("_rows").alias("total_admissions"),
        F.sum("_discharged").alias("discharged_admissions"),
        F.sum("_stay_sum").alias("_stay_sum"))
    return merged.select(*SITE_AND_NAME, "admission_month", "total_admissions", "discharged_admissions",
                         _mean("_stay_sum", "discharged_admissions").alias("avg_length_of_stay_days"))


def appointment_status_summary(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Appointments and mean recorded wait per (site, name) and exact status."""
    per_id = appointments.groupBy("department_id", "status").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("waiting_days").cast("long")).alias("_wait_sum"),
        F.count("waiting_days").alias("_wait_n"))
    merged = attach_department(per_id, departments, "inner").groupBy(*SITE_AND_NAME, "status").agg(
        F.sum("_rows").alias("appointments"),
        F.sum("_wait_sum").alias("_wait_sum"),
        F.sum("_wait_n").alias("_wait_n"))
    return merged.select(*SITE_AND_NAME, "status", "appointments",
                         _mean("_wait_sum", "_wait_n").alias("avg_waiting_days"))


def breach_trend_by_month(appointments: DataFrame, departments: DataFrame,
                          breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Appointments and 18-week breaches per (site, name) and month of the appointment."""
    per_id = appointments.groupBy("department_id",
                                  C.month_start("appointment_date").alias("appointment_month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("waiting_days") > breach_days).alias("_breaches"))
    merged = attach_department(per_id, departments, "inner").groupBy(*SITE_AND_NAME, "appointment_month").agg(
        F.sum("_rows").alias("total_appointments"),
        F.sum("_breaches").alias("breaches"))
    rate = F.lit(100.0) * F.col("breaches") / F.col("total_appointments")
    return merged.select(*SITE_AND_NAME, "appointment_month", "total_appointments", "breaches",
                         rate.cast("double").alias("breach_rate_percent"))


def dna_rate_by_department(appointments: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    """Share of appointments on or before ``as_of`` whose status is exactly ``DNA``."""
    past = appointments.where(F.col("appointment_date") <= C.as_date(as_of))
    per_id = past.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == F.lit("DNA")).alias("_dna"))
    merged = roll_up_to_site_and_name(per_id, departments,
                                      F.sum("_rows").alias("past_appointments"),
                                      F.sum("_dna").alias("dna_appointments"))
    rate = F.lit(100.0) * F.col("dna_appointments") / F.col("past_appointments")
    return merged.select(*SITE_AND_NAME, "past_appointments", "dna_appointments",
                         rate.cast("double").alias("dna_rate_percent"))


def future_waiting_list(appointments: DataFrame, departments: DataFrame, as_of,
                        breach_days: int = C.BREACH_DAYS) -> DataFrame:
    """Appointments after ``as_of`` with status exactly ``Scheduled``, per (site, name)."""
    future = appointments.where((F.col("appointment_date") > C.as_date(as_of))
                                & (F.col("status") == F.lit("Scheduled")))
    per_id = future.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("waiting_days") > breach_days).alias("_long"),
        F.sum(F.col("waiting_days").cast("long")).alias("_wait_sum"),
        F.count("waiting_days").alias("_wait_n"),
        F.min("appointment_date").alias("_first"),
        F.max("appointment_date").alias("_last"))
    merged = roll_up_to_site_and_name(per_id, departments,
                                      F.sum("_rows").alias("scheduled_appointments"),
                                      F.sum("_long").alias("over_18_weeks"),
                                      F.sum("_wait_sum").alias("_wait_sum"),
                                      F.sum("_wait_n").alias("_wait_n"),
                                      F.min("_first").alias("first_appointment_date"),
                                      F.max("_last").alias("last_appointment_date"))
    return merged.select(*SITE_AND_NAME, "scheduled_appointments", "over_18_weeks",
                         _mean("_wait_sum", "_wait_n").alias("avg_waiting_days"),
                         "first_appointment_date", "last_appointment_date")


def long_stay_inpatients(admissions: DataFrame, as_of, min_days: int = 21) -> DataFrame:
    """Stays open on ``as_of`` that began at least ``min_days`` earlier.

    In hospital on ``as_of`` means admitted on or before it and not
    discharged by it (no discharge date, or a later one).  Unknown patients
    and departments are kept.
    """
    day = C.as_date(as_of)
    in_bed = admissions.where((F.col("admission_date") <= day)
                              & (F.col("discharge_date").isNull() | (F.col("discharge_date") > day))
                              & (F.datediff(day, F.col("admission_date")) >= min_days))
    keys = ["admission_id", "patient_id", "department_id", "admission_date"]
    return in_bed.select(*keys).distinct().withColumn(
        "days_in_hospital", F.datediff(day, F.col("admission_date")))


def emergency_admission_share(admissions: DataFrame, departments: DataFrame,
                              admission_type: str = "Emergency") -> DataFrame:
    """Share of admissions per (site, name) whose type is exactly ``admission_type``."""
    per_id = admissions.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("admission_type") == F.lit(admission_type)).alias("_typed"))
    merged = roll_up_to_site_and_name(per_id, departments,
                                      F.sum("_rows").alias("total_admissions"),
                                      F.sum("_typed").alias("emergency_admissions"))
    share = F.lit(100.0) * F.col("emergency_admissions") / F.col("total_admissions")
    return merged.select(*SITE_AND_NAME, "total_admissions", "emergency_admissions",
                         share.cast("double").alias("emergency_share_percent"))


def _discharges(admissions: DataFrame) -> DataFrame:
    return (admissions.where(F.col("discharge_date").isNotNull())
            .select("admission_id", "patient_id", "department_id", "discharge_date").distinct())


def _with_next_appointment(discharges: DataFrame, appointments: DataFrame) -> DataFrame:
    """Add ``visit``, the patient's first appointment on a later day (id, status and day; the lowest id of that day).

    Both tables are first reduced to one row per patient and day; the next
    appointment is looked up in that order of days, whose length is bounded by
    the calendar.
    """
    first = F.min(F.struct("appointment_id", "status"))
    booked = appointments.groupBy("patient_id", F.col("appointment_date").alias("day")).agg(first.alias("first"))
    left = discharges.select("patient_id", F.col("discharge_date").alias("day")).distinct()
    days = booked.unionByName(left, allowMissingColumns=True).groupBy("patient_id", "day").agg(F.min("first").alias("first"))
    visit = F.when(F.col("first").isNotNull(), F.struct("first.appointment_id", "first.status", "day"))
    later = Window.partitionBy("patient_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.select("patient_id", F.col("day").alias("discharge_date"),
                            F.last(visit, ignorenulls=True).over(later).alias("visit"))
    return discharges.join(following, ["patient_id", "discharge_date"], "left")


def follow_up_after_discharge(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """For every discharge, the patient's first completed appointment on a later day."""
    return _with_next_appointment(_discharges(admissions), appointments.where(F.col("status") == "Completed")).select(
        "admission_id", "patient_id", "department_id", "discharge_date",
        F.col("visit.appointment_id").alias("follow_up_appointment_id"), F.col("visit.day").alias("follow_up_date"),
        F.datediff("visit.day", "discharge_date").alias("days_to_follow_up"))


def did_not_attend_after_discharge(admissions: DataFrame, appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Discharges per (site, name), and those whose patient missed the next appointment, wherever it was."""
    following = _with_next_appointment(_discharges(admissions), appointments)
    per_department = following.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(F.col("visit.status") == "DNA").alias("missed_next_appointment"))
    return roll_up_to_site_and_name(per_department, departments, F.sum("discharges").alias("discharges"),
                                    F.sum("missed_next_appointment").alias("missed_next_appointment"))


def diagnosis_cooccurrence(admissions: DataFrame) -> DataFrame:
    """Pairs of diagnosis categories that patients have both of, with their lift.

    A category is the first three characters of the code in upper case.  Each
    patient's categories are distinct before they are paired, so many stays
    with the same diagnoses give one pair.
    """
    has = admissions.select("patient_id", F.upper(F.substring("diagnosis_code", 1, 3)).alias("category")).distinct()
    sizes = has.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    patients = admissions.select("patient_id").distinct().agg(F.count(F.lit(1))).scalar()
    first = has.select("patient_id", F.col("category").alias("first_category"))
    second = has.select("patient_id", F.col("category").alias("second_category"))
    pairs = (first.join(second, "patient_id").where(F.col("first_category") < F.col("second_category"))
             .groupBy("first_category", "second_category").agg(F.count(F.lit(1)).alias("patients")))
    return (pairs.join(sizes.select(F.col("category").alias("first_category"), F.col("size").alias("a")), "first_category")
            .join(sizes.select(F.col("category").alias("second_category"), F.col("size").alias("b")), "second_category")
            .select("first_category", "second_category", "patients",
                    (F.col("patients").cast("double") * patients / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


DASHBOARD_KEYS = ["hospital_site", "department_name", "month"]
DASHBOARD_LEVELS = [DASHBOARD_KEYS, ["hospital_site", "month"], ["month"], ["hospital_site", "department_name"],
                    ["hospital_site"], []]


def _firsts_by_month(seen: DataFrame) -> DataFrame:
    """Per department and month, the ids whose first place within a group it is, for the groups of each level (``n_0`` and so on)."""
    places = seen.where(F.col("id").isNotNull()).select("id", "site", "department", "month").repartition("id").distinct()

    # One step for each number of DASHBOARD_LEVELS but 0, whose groups hold a distinct place once; in this order the first three share a sort.
    places = places.withColumn("first_0", F.lit(1))
    for i, within, order in ((5, [], ["site", "department", "month"]), (4, ["site"], ["department", "month"]),
                             (3, ["site", "department"], ["month"]), (1, ["site", "month"], ["department"]),
                             (2, ["month"], ["site", "department"])):
        rank = F.row_number().over(Window.partitionBy("id", *within).orderBy(*order))
        places = places.withColumn(f"first_{i}", (rank == 1).cast("int"))
    return places.groupBy("department", "month").agg(*[F.sum(f"first_{i}").alias(f"n_{i}") for i in range(len(DASHBOARD_LEVELS))])


def activity_dashboard(admissions: DataFrame, appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly activity per department with all subtotals, each id and patient counted once per group.

    Six levels: site, department and month; site and month; month; site and
    department; site; everything.  A column a level does not group by is null.

    An id's distinct places (site, department, month) are few.  In each level it
    counts in the first of its places within a group, so the subtotals are
    plain sums over the months of departments instead of distinct counts over
    every row at six levels.  Until then a site and a department stand as the smallest
    department id that has their names, and levels share the order of rows where they can.
    """
    smallest = F.min("department_id")
    numbered = departments.select("department_id", *SITE_AND_NAME, smallest.over(Window.partitionBy("hospital_site")).alias("site"),
                                  smallest.over(Window.partitionBy(*SITE_AND_NAME)).alias("department"))

    def seen(rows, day, counted):
        return rows.select("department_id", C.month_start(day).alias("month"), counted.alias("id"))

    late = F.when(C.over_18_weeks(), F.col("appointment_id"))
    kinds = {"admissions": seen(admissions, "admission_date", F.col("admission_id")),
             "appointments": seen(appointments, "appointment_date", F.col("appointment_id")),
             "over_18_weeks": seen(appointments, "appointment_date", late),
             "patients": seen(admissions, "admission_date", F.col("patient_id")).unionByName(
                 seen(appointments, "appointment_date", F.col("patient_id")))}
    months = union_all([_firsts_by_month(attach_department(rows, numbered, "inner", ("site", "department"))).withColumn("kind", F.lit(kind))
                        for kind, rows in kinds.items()])
    months = months.join(numbered.select(F.col("department_id").alias("department"), *SITE_AND_NAME), "department")
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[
        (F.col(k) if k in level else F.lit(None).cast("date" if k == "month" else "string")).alias(k) for k in DASHBOARD_KEYS],
        F.col(f"n_{i}").alias("n")) for i, level in enumerate(DASHBOARD_LEVELS)])
    return (months.select("kind", F.inline(levels)).groupBy("level", *DASHBOARD_KEYS)
            .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in kinds])
            .drop("level"))

"""Stays as date intervals: continuous spells, overlapping pairs and bed census.

All three avoid comparing every stay of a patient with every other:

* spells are a gaps-and-islands pass over each patient's ordered stays
  (a running maximum of the discharge dates seen so far);
* overlapping pairs use the sorted order: a non-empty stay overlaps exactly
  the later-starting stays that start before it ends, which form one
  contiguous run of positions, so only the overlapping pairs are produced;
* the bed census is a difference array (+1 on admission, -1 on discharge):
  per admission first, so repeated rows count once, then per department
  over its calendar.

Per-patient orderings are split by admission date: rows are partitioned
by (patient, day) and only one summary row per (patient, day) travels to
the per-patient windows, so a patient with a huge number of stays is
spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.sequence import ordered_sequence

# Stands in for "no end" (an open stay) wherever a comparable date is needed.
OPEN_END = "9999-12-31"
PARTNERS_PER_STEP = 1000


def _open_end():
    return F.lit(OPEN_END).cast("date")


def label_runs(rows: DataFrame, key: list[str], start: str, end: str, order: list[str]) -> DataFrame:
    """Number each key's intervals and say which maximal run of overlapping or touching ones they are in.

    Rows are ordered by ``start`` then ``order``.  A row joins the current run
    when its start is on or before the latest end seen so far in the key
    (a null end is unbounded); otherwise it starts a new run.  Adds ``_pos``
    (position in the key), ``_run`` (position of the run's first row) and
    ``_end_key`` (the end, a far date when open).

    One pass, split by start day.  All rows of a day share their start d,
    so with carry = the latest end of all earlier days, the day's run
    starts are its first rows up to and including the first one ending on
    or after d - and only when d > carry.  Each row's run is then the
    position of the last run start at or before it; the day-level facts
    (carry, the day's last run start, the last run start of earlier days)
    come from one window over one summary row per (key, day), whose length
    is bounded by the calendar.
    """
    end_key = F.coalesce(F.col(end), _open_end())
    present = F.col(start).isNotNull()
    for k in key:
        present = present & F.col(k).isNotNull()
    rows = rows.where(present)
    ordered = [F.col(c).asc_nulls_last() for c in order]
    in_day = Window.partitionBy(*key, start).orderBy(*ordered)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    j = F.row_number().over(in_day)
    rows = rows.select(
        *rows.columns, end_key.alias("_end_key"), j.alias("_j"),
        F.count(F.lit(1)).over(whole_day).alias("_n"),
        F.max(end_key).over(whole_day).alias("_day_end"),
        F.min(F.when(end_key >= F.col(start), j)).over(whole_day).alias("_m"))

    across = Window.partitionBy(*key).orderBy(start)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.where(F.col("_j") == 1).select(*key, start, "_n", "_day_end", "_m")
    days = days.select(*key, start, "_n", "_m",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                       F.max("_day_end").over(before).alias("_carry"))
    has_start = F.col("_carry").isNull() | (F.col(start) > F.col("_carry"))
    days = days.withColumn("_has_start", has_start).withColumn(
        "_last_start", F.when(F.col("_has_start"),
                              F.col("_offset") + F.coalesce(F.col("_m"), F.col("_n"))))
    days = days.select(*key, start, "_offset", "_has_start", "_last_start",
                       F.max("_last_start").over(before).alias("_start_before"))

    labelled = rows.join(days.drop("_n", "_m"), on=[*key, start], how="inner")
    last_in_day = F.coalesce(F.col("_m"), F.col("_n"))
    own = F.col("_offset") + F.col("_j")
    run = (F.when(F.col("_has_start") & (F.col("_j") <= last_in_day), own)
           .when(F.col("_has_start"), F.col("_offset") + last_in_day)
           .otherwise(F.col("_start_before")))
    return labelled.withColumn("_pos", own).withColumn("_run", run)


def merge_intervals(rows: DataFrame, key: list[str], start: str, end: str, order: list[str],
                    member: str, first: str | None = None) -> DataFrame:
    """Merge each key's intervals into the runs of ``label_runs``.

    Returns one row per run: ``key``, ``run`` (runs of a key in order), ``run_start``, ``run_end`` (null when
    open), ``members`` (distinct ``member`` values) and ``first_member``, the
    value of ``first`` (by default ``member``) on the run's first row.
    """
    runs = label_runs(rows, key, start, end, order).groupBy(*key, "_run").agg(
        F.min(F.struct("_pos", F.col(start).alias("s"), F.col(first or member).alias("m"))).alias("_first"),
        F.max("_end_key").alias("_end"),
        F.count_distinct(member).alias("members"))
    return runs.select(
        *key, F.col("_run").alias("run"),
        F.col("_first").getField("s").alias("run_start"),
        F.when(F.col("_end") == _open_end(), F.lit(None).cast("date")).otherwise(F.col("_end")).alias("run_end"),
        "members",
        F.col("_first").getField("m").alias("first_member"))


STAY_ORDER = ["admission_id", "discharge_date", "department_id", "admission_type", "diagnosis_code"]


def admission_spells(admissions: DataFrame) -> DataFrame:
    """Join each patient's back-to-back and overlapping admissions into continuous spells.

    Distinct rows of all departments are ordered per patient by admission
    date, admission id and discharge date (nulls last).  A spell ends at the
    latest discharge of its rows, or is open (null) when any row is open.
    """
    rows = admissions.distinct()
    runs = merge_intervals(rows, ["patient_id"], "admission_date", "discharge_date", STAY_ORDER,
                           member="admission_id")
    return runs.select("patient_id", F.col("run_start").alias("spell_start"),
                       F.col("run_end").alias("spell_end"), F.col("members").alias("admissions"),
                       F.col("first_member").alias("first_admission_id"))


def patient_flow_between_departments(admissions: DataFrame) -> DataFrame:
    """Moves between departments within spells: per ordered pair, moves and distinct patients.

    A move is a stay that joined a spell in another department than the
    patient's stay just before.
    """
    stays = admissions.select("patient_id", "admission_id", "admission_date", "discharge_date", "department_id").distinct()
    placed = label_runs(stays, ["patient_id"], "admission_date", "discharge_date",
                        ["admission_id", "discharge_date", "department_id"])
    to = placed.select("patient_id", "_run", "_pos", F.col("department_id").alias("to_department_id"))
    before = placed.select("patient_id", "_run", (F.col("_pos") + 1).alias("_pos"),
                           F.col("department_id").alias("from_department_id"))
    moves = (to.join(before, ["patient_id", "_run", "_pos"])
             .where(F.col("from_department_id") != F.col("to_department_id"))
             .groupBy("from_department_id", "to_department_id", "patient_id").agg(F.count(F.lit(1)).alias("moves")))
    return moves.groupBy("from_department_id", "to_department_id").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("patients"))


def overlapping_stays(admissions: DataFrame) -> DataFrame:
    """Pairs of a patient's admissions whose stays share at least one day.

    A stay runs from admission (included) to discharge (excluded); an open
    stay has no end; same-day and reversed stays are empty and overlap
    nothing.  With a patient's non-empty stays sorted by start, stay i
    overlaps the later stays at positions pos(i)+1 .. k(i), where k(i) is the
    number of the patient's stays starting before i ends.  k(i) comes from
    per-day start counts summed over the patient's days, so the pairs are
    produced directly, with no candidate pair that fails to overlap.  Most
    stays end before the patient's next one starts; k(i) is found for the others only.
    """
    stays = (admissions.select("patient_id", "admission_id", "admission_date",
                               F.coalesce("discharge_date", _open_end()).alias("_end"))
             .where(F.col("_end") > F.col("admission_date")).distinct())
    positioned = ordered_sequence(stays, ["patient_id"], "admission_date", ["admission_id", "_end"],
                                  position="_pos", following={"_next": "admission_date"})
    overlapping = positioned.where(F.col("_next") < F.col("_end"))
    # Number of the patient's stays starting strictly before each day on which one of these ends.
    starts = stays.groupBy("patient_id", F.col("admission_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_starting"))
    ends = overlapping.select("patient_id", F.col("_end").alias("_day")).distinct().withColumn(
        "_starting", F.lit(0).cast("long"))
    # Each day has at most one row of either kind, and the end (0) comes first.
    per_patient = Window.partitionBy("patient_id").orderBy("_day", "_starting").rowsBetween(Window.unboundedPreceding, -1)
    started_before = (starts.unionByName(ends)
                      .select("patient_id", F.col("_day").alias("_end"), "_starting", F.sum("_starting").over(per_patient).alias("_k"))
                      .where(F.col("_starting") == 0).drop("_starting"))
    reach = overlapping.join(started_before, ["patient_id", "_end"], "inner")
    # Partners are listed in steps, so an early open stay never makes one array of all later ones.
    steps = (reach.withColumn("_k", F.col("_k").cast("int"))
             .select("patient_id", "_k", F.col("admission_id").alias("_a"),
                     F.explode(F.sequence(F.col("_pos") + 1, F.col("_k"), F.lit(PARTNERS_PER_STEP))).alias("_from")))
    partners = steps.select("patient_id", "_a", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_k"), F.col("_from") + PARTNERS_PER_STEP - 1))).alias("_pos"))
    others = positioned.select("patient_id", "_pos", F.col("admission_id").alias("_b"))
    pairs = partners.join(others, ["patient_id", "_pos"], "inner").where(F.col("_a") != F.col("_b"))
    return pairs.select("patient_id", F.least("_a", "_b").alias("first_admission_id"),
                        F.greatest("_a", "_b").alias("second_admission_id")).distinct()


def daily_bed_occupancy(admissions: DataFrame, departments: DataFrame, from_date=None,
                        to_date=None) -> DataFrame:
    """Midnight census per department and day from ``from_date`` to ``to_date`` inclusive.

    A stay occupies a bed at the end of day d when admitted on or before d
    and not discharged by d.  Each (admission, department) first gets its
    own difference array (+1 on admission, -1 on discharge, summed per day);
    a running sum over its event days shows when the admission enters and
    leaves the census, so repeated or overlapping rows of one admission
    count once.  Those entries and exits, summed per department and day and
    run over the calendar, give the census.  Every window runs over days (a
    bounded number per admission or department), never over raw rows.
    Without dates, the range is the first to the last admission date in the
    table.  Every department appears on every day, zero included; unknown
    departments are not counted.
    """
    known = admissions.join(departments.select("department_id"), "department_id", "left_semi")
    rows = (known.select("admission_id", "department_id", "admission_date", "discharge_date").distinct()
            .where(F.col("discharge_date").isNull() | (F.col("discharge_date") > F.col("admission_date"))))
    steps = rows.select("admission_id", "department_id", F.explode(F.array(
        F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("delta")))).alias("_e"))
    steps = steps.where(F.col("_e.day").isNotNull()).groupBy(
        "admission_id", "department_id", F.col("_e.day").alias("_day")).agg(F.sum("_e.delta").alias("_delta"))
    per_admission = Window.partitionBy("admission_id", "department_id").orderBy("_day")
    lo = C.as_date(from_date) if from_date is not None else admissions.agg(F.min("admission_date")).scalar()
    hi = C.as_date(to_date) if to_date is not None else admissions.agg(F.max("admission_date")).scalar()
    transitions = steps.select(
        "admission_id", "department_id", "_day",
        F.sum("_delta").over(per_admission.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_running"))
    transitions = transitions.select(
        "department_id", "_day",
        ((F.col("_running") > 0).cast("int")
         - F.coalesce(F.lag(F.col("_running") > 0).over(per_admission), F.lit(False)).cast("int"))
        .cast("long").alias("_delta"))
    deltas = (transitions.where(F.col("_delta") != 0)
              .select("department_id", F.greatest(F.col("_day"), lo).alias("_day"), "_delta")
              .where(F.col("_day") <= hi)
              .groupBy("department_id", "_day").agg(F.sum("_delta").alias("_delta")))
    calendar = departments.select("department_id", F.explode(F.sequence(lo, hi)).alias("census_date"))
    daily = calendar.join(deltas.withColumnRenamed("_day", "census_date"), ["department_id", "census_date"], "left")
    running = Window.partitionBy("department_id").orderBy("census_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("department_id", "census_date",
                        F.sum(F.coalesce(F.col("_delta"), F.lit(0).cast("long"))).over(running)
                        .cast("long").alias("occupied_beds"))


def bed_occupancy_rate(admissions: DataFrame, departments: DataFrame, wards: DataFrame, from_date=None,
                       to_date=None) -> DataFrame:
    """The midnight census beside the beds of the department's wards open that day, and their ratio.

    Capacity is a difference array as well: a ward adds its beds on the day it
    opens and takes them back on the day it closes.
    """
    census = daily_bed_occupancy(admissions, departments, from_date, to_date)
    used = wards.where(F.col("closed_on").isNull() | (F.col("closed_on") > F.col("opened_on")))
    steps = used.select("department_id", F.explode(F.array(
        F.struct(F.col("opened_on").alias("day"), F.col("beds").cast("long").alias("beds")),
        F.struct(F.col("closed_on").alias("day"), (-F.col("beds")).cast("long").alias("beds")))).alias("_e"))
    steps = (steps.where(F.col("_e.day").isNotNull())
             .groupBy("department_id", F.col("_e.day").alias("day")).agg(F.sum("_e.beds").alias("beds")))
    # Days of change before the range have no census row, so both are summed in one order of days.
    days = (census.select("department_id", F.col("census_date").alias("day"), "occupied_beds", F.lit(0).cast("long").alias("beds"))
            .unionByName(steps, allowMissingColumns=True).groupBy("department_id", "day")
            .agg(F.max("occupied_beds").alias("occupied_beds"), F.sum("beds").alias("beds")))
    upto = Window.partitionBy("department_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capacity = F.coalesce(F.sum("beds").over(upto), F.lit(0)).cast("long")
    return (days.withColumn("bed_capacity", capacity).where(F.col("occupied_beds").isNotNull())
            .select("department_id", F.col("day").alias("census_date"), "occupied_beds", "bed_capacity",
                    F.when(F.col("bed_capacity") > 0, 100.0 * F.col("occupied_beds") / F.col("bed_capacity"))
                    .alias("occupancy_percent")))


def bed_days_by_department_month(admissions: DataFrame, departments: DataFrame, from_date=None,
                                 to_date=None) -> DataFrame:
    """Occupied bed-days per department and calendar month: the midnight census summed over days."""
    census = daily_bed_occupancy(admissions, departments, from_date, to_date)
    return census.groupBy("department_id", C.month_start("census_date").alias("census_month")).agg(
        F.sum("occupied_beds").cast("long").alias("bed_days"),
        F.count(F.lit(1)).alias("census_days"))

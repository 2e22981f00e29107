"""Patterns in the order of a patient's stays and appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.intervals import STAY_ORDER, label_runs


def emergency_spells(admissions: DataFrame) -> DataFrame:
    """Continuous spells that began with an emergency: ``patient_id, position, spell_start, spell_end``."""
    rows = label_runs(admissions.distinct(), ["patient_id"], "admission_date", "discharge_date", STAY_ORDER)
    # Of the rows on the spell's first day, an emergency comes first.
    begin = F.min(F.struct("admission_date", (~F.coalesce(F.col("admission_type") == "Emergency", F.lit(False))).alias("planned")))
    still_open = F.max(F.col("discharge_date").isNull())
    spells = rows.groupBy("patient_id", F.col("_run").alias("position")).agg(
        begin.alias("begin"), F.when(~still_open, F.max("discharge_date")).alias("spell_end"))
    return spells.where(~F.col("begin.planned")).select("patient_id", "position", F.col("begin.admission_date").alias("spell_start"), "spell_end")


def care_pathway_matches(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Patients who came back as an emergency after an emergency stay and two missed appointments.

    One row per match, with the date of each step.  Missed appointments are counted
    per patient and day before they meet the patient's stays, so a patient gives no
    more pairs than the calendar has days for either.
    """
    following = F.lead("spell_start").over(Window.partitionBy("patient_id").orderBy("position"))
    returns = (emergency_spells(admissions).withColumn("next_stay_start", following)
               .where(F.col("spell_end").isNotNull() & F.col("next_stay_start").isNotNull()))
    missed = (appointments.where(F.col("status") == "DNA").select("patient_id", "appointment_id", "appointment_date").distinct()
              .groupBy("patient_id", "appointment_date").agg(F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("times")))
    between = (F.col("appointment_date") > F.col("spell_end")) & (F.col("appointment_date") < F.col("next_stay_start"))
    steps = returns.join(missed, "patient_id").where(between).groupBy(*returns.columns).agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(F.array_repeat("appointment_date", F.col("times"))))), 1, 2).alias("missed"))
    return steps.where(F.size("missed") == 2).select(
        "patient_id", F.col("spell_start").alias("first_stay_start"), F.col("spell_end").alias("first_stay_end"),
        F.col("missed")[0].alias("first_missed_date"), F.col("missed")[1].alias("second_missed_date"), "next_stay_start")

"""How long patients stay, with open stays counted as still running (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, attach_department


def length_of_stay_survival(admissions: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    """Share of patients still in hospital after each number of days, per (site, name).

    A mean over discharged stays leaves out the long ones that still run.  The
    product-limit estimator uses them for as long as they were observed: of the
    stays that lasted at least n days, the share that did not end on day n carries
    on.  A discharge after ``as_of`` is not known yet, so its stay still runs.
    ``median_stay_days`` is the first day on which at most half are left, null if
    more than half are.

    Stays are counted per department and day first, so the windows only see one
    row for each number of days.
    """
    day = C.as_date(as_of)
    ended = F.coalesce(F.col("discharge_date") <= day, F.lit(False))
    days = F.datediff(F.when(ended, F.col("discharge_date")).otherwise(day), F.col("admission_date"))
    counts = (admissions.where(F.col("admission_date") <= day)
              .select("department_id", days.alias("stay_days"), ended.cast("int").alias("_ended")).where(F.col("stay_days") >= 0)
              .groupBy("department_id", "stay_days").agg(F.count(F.lit(1)).alias("_stays"), F.sum("_ended").alias("_ended")))
    per_day = attach_department(counts, departments).groupBy(*SITE_AND_NAME, "stay_days").agg(
        F.sum("_stays").alias("_stays"), F.sum("_ended").alias("discharged"))
    group = Window.partitionBy(*SITE_AND_NAME)
    longer = group.orderBy(F.desc("stay_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = group.orderBy("stay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (per_day.withColumn("at_risk", F.sum("_stays").over(longer)).where(F.col("discharged") > 0)
             .withColumn("share_still_in", F.product(1 - F.col("discharged") / F.col("at_risk")).over(earlier)))
    half = F.min(F.when(F.col("share_still_in") <= 0.5 + 1e-9, F.col("stay_days"))).over(group)
    return curve.select(*SITE_AND_NAME, "stay_days", "at_risk", "discharged", "share_still_in", half.alias("median_stay_days"))

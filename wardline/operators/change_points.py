"""When a department's waits moved to a new level."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical as C
from wardline.operators.departments import SITE_AND_NAME, attach_department

PERIODS = ("hospital_site string, department_name string, first_month date, last_month date, "
           "appointments long, avg_waiting_days double")


def best_periods(months: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Divide months, each given as (rows, sum, sum of squares), into periods of one level each.

    A period costs its rows' squared distance from its mean, and every period after the
    first also the variance of all rows times the logarithm of their number, so that a
    new period has to explain more than chance would.  The cheapest division is found by
    dynamic programming over the last period's first month; of equal ones, that with
    fewer periods is taken.  Returns (first, end) positions.
    """
    totals = [(0, 0, 0)]
    for month in months:
        totals.append(tuple(a + b for a, b in zip(totals[-1], month)))

    def distance(first: int, end: int) -> float:
        n, s, q = (b - a for a, b in zip(totals[first], totals[end]))
        return (n * q - s * s) / n  # whole numbers up to the division, so equal waits give exactly 0

    rows = totals[-1][0]
    per_shift = distance(0, len(months)) / rows * math.log(rows)
    best = [(0.0, 0, 0)]  # cost, periods and first month of the last period, by end
    for end in range(1, len(months) + 1):
        found = (distance(0, end), 1, 0)
        for first in range(1, end):
            cost, periods = best[first][0] + distance(first, end) + per_shift, best[first][1] + 1
            same = math.isclose(cost, found[0], rel_tol=1e-12)
            if periods < found[1] if same else cost < found[0]:
                found = (cost, periods, first)
        best.append(found)
    periods, end = [], len(months)
    while end:
        periods.append((best[end][2], end))
        end = best[end][2]
    return periods[::-1]


def _periods_of_group(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month", ignore_index=True)
    sums = [tuple(int(x) for x in row) for row in months[["n", "s", "q"]].itertuples(index=False)]
    out = []
    for first, end in best_periods(sums):
        n, s = (sum(row[i] for row in sums[first:end]) for i in (0, 1))
        out.append((*months.loc[0, SITE_AND_NAME], months.loc[first, "month"], months.loc[end - 1, "month"], n, s / n))
    return pd.DataFrame(out, columns=[*SITE_AND_NAME, "first_month", "last_month", "appointments", "avg_waiting_days"])


def waiting_change_points(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Periods of months with one level of waiting per (site, name); each but the first begins with a shift.

    Appointments without a recorded wait or a known department are left out; placeholders
    count as stored.  Spark adds the waits up per department and month, so a group that is
    divided has one row per calendar month, however many appointments there are.
    """
    wait = F.col("waiting_days").cast("long")
    monthly = (appointments.where(wait.isNotNull())
               .groupBy("department_id", C.month_start("appointment_date").alias("month"))
               .agg(F.count(wait).alias("n"), F.sum(wait).alias("s"), F.sum(wait * wait).alias("q")))
    merged = attach_department(monthly, departments).groupBy(*SITE_AND_NAME, "month").agg(*[F.sum(c).alias(c) for c in ("n", "s", "q")])
    return merged.groupBy(*SITE_AND_NAME).applyInPandas(_periods_of_group, PERIODS)

"""Clinical measures as Spark column expressions.

All expressions are built-ins, so they stay inside whole-stage code
generation.  Thresholds are keyword arguments whose defaults are the
operational definitions used by the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An 18-week referral-to-treatment wait, in days (18 * 7).
BREACH_DAYS = 126
# A readmission follows the previous discharge by 0 to this many days.
READMISSION_DAYS = 30
# Age bands: (lower bound exclusive, upper bound inclusive, label).
AGE_BANDS = [(0, 18, "0-18"), (18, 40, "19-40"), (40, 65, "41-65"), (65, 120, "66+")]
# Pressure score weights: open stays, long waits, mean wait.
PRESSURE_WEIGHTS = (2, 1.5, 10)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text, or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def length_of_stay_days(admission="admission_date", discharge="discharge_date") -> Column:
    """Days from admission to discharge: 0 same day, negative if reversed, null while open."""
    return F.datediff(_col(discharge), _col(admission))


def is_active_admission(discharge="discharge_date") -> Column:
    """1 while the stay is open (no discharge date), else 0; a future discharge is not open."""
    return _col(discharge).isNull().cast("int")


def over_18_weeks(waiting="waiting_days", days: int = BREACH_DAYS) -> Column:
    """True when the recorded wait is over ``days``; a null wait is not a breach."""
    return F.coalesce(_col(waiting) > F.lit(days), F.lit(False))


def age_in_years(as_of, birth="date_of_birth") -> Column:
    """Whole days since birth divided by 365.25, truncated toward zero.

    This is the operational age, not calendar age: someone is 18 on their
    19th birthday in 2024, and a birth after ``as_of`` gives 0 or less.
    """
    days = F.datediff(as_date(as_of), _col(birth))
    return (days / F.lit(365.25)).cast("int")


def age_band(age="age", bands=AGE_BANDS) -> Column:
    """Label of the band with lower < age <= upper; null outside every band (so age 0 has none)."""
    a = _col(age)
    expr = None
    for lower, upper, label in bands:
        cond = (a > F.lit(lower)) & (a <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_readmission(days_since_previous="days_since_previous_discharge",
                   days: int = READMISSION_DAYS) -> Column:
    """1 when the gap since the previous discharge is 0 to ``days`` inclusive, else 0."""
    gap = _col(days_since_previous)
    return F.when(gap.between(0, days), F.lit(1)).otherwise(F.lit(0))


def pressure_score(active="active_admissions", long_waits="over_18_week_waits",
                   mean_wait="avg_waiting_days", weights=PRESSURE_WEIGHTS) -> Column:
    """open stays * 2 + long waits * 1.5 + mean wait / 10; null when any term is null."""
    w_active, w_waits, mean_divisor = weights
    return (_col(active) * F.lit(w_active)
            + _col(long_waits) * F.lit(float(w_waits))
            + _col(mean_wait) / F.lit(float(mean_divisor)))


def month_start(day) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC clock hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    hour = F.floor(micros / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(_MICROS_PER_HOUR))

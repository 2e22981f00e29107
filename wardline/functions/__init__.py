"""Column expressions shared by the queries; all are Spark built-ins."""

from wardline.functions.clinical import (
    AGE_BANDS,
    BREACH_DAYS,
    READMISSION_DAYS,
    age_band,
    age_in_years,
    as_date,
    is_active_admission,
    is_readmission,
    length_of_stay_days,
    month_start,
    over_18_weeks,
    pressure_score,
    utc_date,
    utc_hour_start,
)

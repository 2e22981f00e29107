"""Declared schemas of the source tables and the admission change feed.

The source database declares these columns (ids as 64-bit integers, dates as
calendar dates, text with a maximum length).  Reading raw CSV with these
schemas, instead of inferring types, keeps national numbers as text (leading
zeros survive) and makes a malformed value fail the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("hospital_site", T.StringType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("specialty", T.StringType()),
])

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("nhs_number", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("postcode", T.StringType()),
])

ADMISSIONS = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("discharge_date", T.DateType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
])

APPOINTMENTS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("appointment_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("waiting_days", T.IntegerType()),
])

ADMISSION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("admission_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("discharge_date", T.DateType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
])

SOURCE_TABLES = {
    "departments": DEPARTMENTS,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "appointments": APPOINTMENTS,
}

# The four source tables in load order: dimensions before facts.
SOURCE_TABLE_ORDER = ["departments", "patients", "admissions", "appointments"]

# The primary key of each source table is its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SOURCE_TABLES.items()}

# Columns the source declares nullable; every other column is NOT NULL.
NULLABLE_COLUMNS = {"patients": ["postcode"], "admissions": ["discharge_date"]}

# Declared maximum lengths (characters) of the text columns.
MAX_LENGTHS = {
    "departments": {"hospital_site": 100, "department_name": 100, "specialty": 100},
    "patients": {"nhs_number": 20, "gender": 20, "postcode": 20},
    "admissions": {"admission_type": 50, "diagnosis_code": 20},
    "appointments": {"status": 50},
}

ADMISSION_ROW_COLUMNS = [f.name for f in ADMISSIONS.fields]
CHANGE_IMAGE_COLUMNS = ADMISSION_ROW_COLUMNS[1:]


def required_columns(table: str) -> list[str]:
    """Columns of a source table declared NOT NULL, in table order."""
    optional = set(NULLABLE_COLUMNS.get(table, []))
    return [f.name for f in SOURCE_TABLES[table].fields if f.name not in optional]

"""A hand-sized hospital with every awkward case, as small DataFrames.

The rows are made up for the tests.  Department 1 and 5 share a site and
name; 3 has no appointments; 4 has no admissions.  Patient 1 turns 19 on
the report day but computes as 18; 3 repeats 2's national number; 4 has a
leading zero; 4 and 7 fall outside every age band.  Admissions have gaps
of 30, 31, -4 and 0 days, a stay after an open stay, an unknown
department, a same-day tie and an unknown patient.  Appointments sit on
both sides of 126 days and one has an unknown department.
"""

from __future__ import annotations

import datetime as dt

from wardline import schemas

AS_OF = dt.date(2024, 2, 1)


def d(text):
    return dt.date.fromisoformat(text) if text else None


DEPARTMENTS = [
    (1, "North", "A&E", "Emergency"),
    (2, "North", "Cardiology", "Heart"),
    (3, "South", "A&E", "Emergency"),
    (4, "South", "Neurology", "Brain"),
    (5, "North", "A&E", "Trauma"),
]

PATIENTS = [
    (1, "9990000001", "Female", d("2005-02-01"), "ZZ1 1AA"),
    (2, "9990000002", "Male", d("2005-01-31"), None),
    (3, "9990000002", "Male", d("1980-06-01"), "ZZ3 1AA"),
    (4, "0990000004", "Unknown", d("2023-09-01"), "ZZ4 1AA"),
    (5, "9990000005", "Female", d("1958-06-01"), "ZZ5 1AA"),
    (6, "9990000006", "Male", d("1957-06-01"), "ZZ6 1AA"),
    (7, "9990000007", "Female", d("1902-06-01"), "ZZ7 1AA"),
    (8, "9990000008", "Male", d("1983-06-01"), "ZZ8 1AA"),
]

ADMISSIONS = [
    (1, 1, 1, d("2023-01-01"), d("2023-01-05"), "Emergency", "I10"),
    (2, 1, 2, d("2023-02-04"), d("2023-02-06"), "Elective", "I10"),
    (3, 1, 1, d("2023-03-09"), d("2023-03-19"), "Emergency", "J45"),
    (4, 1, 1, d("2023-03-15"), None, "Transfer", "J45"),
    (5, 1, 2, d("2023-03-20"), d("2023-03-21"), "Elective", "E11"),
    (6, 2, 99, d("2023-05-01"), d("2023-05-03"), "Emergency", "S72"),
    (7, 2, 5, d("2023-05-10"), d("2023-05-10"), "Emergency", "S72"),
    (8, 2, 3, d("2023-05-10"), None, "Transfer", "N18"),
    (9, 77, 2, d("2023-07-01"), d("2023-07-04"), "Elective", "F32"),
]

APPOINTMENTS = [
    (1, 1, 1, d("2024-01-10"), "Completed", 126),
    (2, 1, 1, d("2024-01-11"), "Cancelled", 127),
    (3, 1, 5, d("2024-01-12"), "DNA", 200),
    (4, 2, 2, d("2024-01-13"), "Scheduled", 10),
    (5, 5, 4, d("2024-01-14"), "Scheduled", 250),
    (6, 6, 99, d("2024-01-15"), "Completed", 130),
]


def frames(spark):
    return {
        "departments": spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS),
        "patients": spark.createDataFrame(PATIENTS, schemas.PATIENTS),
        "admissions": spark.createDataFrame(ADMISSIONS, schemas.ADMISSIONS),
        "appointments": spark.createDataFrame(APPOINTMENTS, schemas.APPOINTMENTS),
    }

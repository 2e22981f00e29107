"""A pseudonymised copy of the patient data for research.

Ids become keyed hashes (HMAC-SHA-256 of the kind of id and the id), so the
released tables still link to each other, the same secret gives the same keys,
and nobody without it can compute a key from an id.  The hash is taken in an
Arrow function on purpose: a secret inside a DataFrame expression would show in
query plans and event logs.
"""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.sources import files


def keyed(kind: str, ids: Column, secret: bytes) -> Column:
    """The text key of an id; null for a null id."""

    def keys(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.digest(secret, f"{kind}:{v}".encode(), "sha256").hex()
                         for v in values.to_pylist()], pa.string())

    return arrow_udf(keys, "string")(ids)


def pseudonymised_release(patients: DataFrame, admissions: DataFrame, appointments: DataFrame, out_root: str,
                          secret: bytes | None = None) -> DataFrame:
    """Write the released ``patients``, ``admissions`` and ``appointments``; returns the admissions.

    No released table holds an original patient, admission or appointment id,
    a national number, a postcode or a full date of birth.  Without a secret a
    new random one is used and forgotten, so the keys match no other release.
    """
    if secret is not None and not secret:
        raise ValueError("an empty secret protects nothing; leave it out for a random one")
    secret = secret or secrets.token_bytes(32)
    people = patients.select("patient_id", "gender", F.year("date_of_birth").alias("birth_year"))
    patient_key = keyed("patient", F.col("patient_id"), secret).alias("patient_key")
    files.parquet_sink(people.select(patient_key, "gender", "birth_year"), out_root, "patients")
    files.parquet_sink(appointments.select(
        patient_key, keyed("appointment", F.col("appointment_id"), secret).alias("appointment_key"),
        "department_id", "appointment_date", "status", "waiting_days"), out_root, "appointments")
    files.parquet_sink(admissions.join(people, "patient_id", "left").select(
        patient_key, keyed("admission", F.col("admission_id"), secret).alias("admission_key"),
        "department_id", "admission_date", "discharge_date", "admission_type",
        F.substring("diagnosis_code", 1, 3).alias("diagnosis_category"), "gender", "birth_year"), out_root, "admissions")
    return files.parquet_scan(patients.sparkSession, out_root, "admissions")

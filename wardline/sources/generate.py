"""Synthetic load-test tables of any size, generated in parallel by Spark.

Every value is a function of (seed, column, row id) through an MD5-based
hash, so the same seed gives the same rows whatever the number of
partitions or executors.  Distributions follow the operational sample
data: uniform, independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import as_date

# Sample vocabularies of the operational system.
GENDERS = ["Male", "Female"]
ADMISSION_TYPES = ["Emergency", "Elective", "Transfer"]
DIAGNOSIS_CODES = ["I10", "J45", "E11", "S72", "N18", "F32"]
APPOINTMENT_STATUSES = ["Completed", "Cancelled", "DNA", "Scheduled"]
# Share of generated admissions that are discharged (the rest stay open).
DISCHARGED_PERCENT = 85


def draw(seed: int, salt: str, modulus: int) -> Column:
    """A uniform integer in [0, modulus) from the row's ``id``, stable across partitionings."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), F.col("id").cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(value, F.lit(modulus))


def pick(seed: int, salt: str, values: list[str]) -> Column:
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, (draw(seed, salt, len(values)) + 1).cast("int"))


def generate_patients(spark: SparkSession, n: int, seed: int, as_of, partitions: int | None = None) -> DataFrame:
    """``n`` patients: unique 10-digit numbers, two genders, ages 1 to 95, invented postcodes."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def letter(salt):
        return F.substring(F.lit(letters), (draw(seed, salt, 26) + 1).cast("int"), 1)

    postcode = F.concat(letter("pc1"), letter("pc2"), (draw(seed, "pc3", 99) + 1).cast("string"), F.lit(" "),
                        draw(seed, "pc4", 10).cast("string"), letter("pc5"), letter("pc6"))
    age_days = draw(seed, "age", 95 * 365) + F.lit(365)
    return ids.select(
        F.col("id").alias("patient_id"),
        (F.lit(1_000_000_000) + F.pmod(F.col("id") * F.lit(2_654_435_761), F.lit(9_000_000_000)))
        .cast("string").alias("nhs_number"),
        pick(seed, "gender", GENDERS).alias("gender"),
        F.date_sub(as_date(as_of), age_days.cast("int")).alias("date_of_birth"),
        postcode.alias("postcode"))


def generate_admissions(spark: SparkSession, n: int, n_patients: int, seed: int, as_of,
                        n_departments: int = 6, partitions: int | None = None) -> DataFrame:
    """``n`` stays over the two years before ``as_of``; 85% end after 1 to 21 days, the rest are open."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    admitted = F.date_sub(as_date(as_of), draw(seed, "admitted", 730).cast("int"))
    discharged = F.when(draw(seed, "open", 100) < DISCHARGED_PERCENT,
                        F.date_add(admitted, (draw(seed, "stay", 21) + 1).cast("int")))
    return ids.select(
        F.col("id").alias("admission_id"),
        (draw(seed, "patient", n_patients) + 1).alias("patient_id"),
        (draw(seed, "department", n_departments) + 1).alias("department_id"),
        admitted.alias("admission_date"),
        discharged.alias("discharge_date"),
        pick(seed, "type", ADMISSION_TYPES).alias("admission_type"),
        pick(seed, "diagnosis", DIAGNOSIS_CODES).alias("diagnosis_code"))


def generate_appointments(spark: SparkSession, n: int, n_patients: int, seed: int, as_of,
                          n_departments: int = 6, partitions: int | None = None) -> DataFrame:
    """``n`` appointments from a year before to six months after ``as_of``, waits of 1 to 250 days."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    day = F.date_add(F.date_sub(as_date(as_of), 365), draw(seed, "day", 365 + 183).cast("int"))
    return ids.select(
        F.col("id").alias("appointment_id"),
        (draw(seed, "patient", n_patients) + 1).alias("patient_id"),
        (draw(seed, "department", n_departments) + 1).alias("department_id"),
        day.alias("appointment_date"),
        pick(seed, "status", APPOINTMENT_STATUSES).alias("status"),
        (draw(seed, "wait", 250) + 1).cast("int").alias("waiting_days"))

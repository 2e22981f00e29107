"""Generated tables are the same for any partitioning and follow their distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.sources import generate as G

AS_OF = dt.date(2025, 3, 31)


def test_same_rows_for_any_partition_count(spark):
    a = G.generate_admissions(spark, 2000, 300, seed=5, as_of=AS_OF, partitions=1).collect()
    b = G.generate_admissions(spark, 2000, 300, seed=5, as_of=AS_OF, partitions=7).collect()
    assert sorted(a) == sorted(b)


def test_distributions(spark):
    adm = G.generate_admissions(spark, 20000, 500, seed=1, as_of=AS_OF)
    stats = adm.agg(F.avg(F.col("discharge_date").isNull().cast("double")).alias("open"),
                    F.min("department_id").alias("lo"), F.max("department_id").alias("hi"),
                    F.max(F.datediff("discharge_date", "admission_date")).alias("longest")).first()
    assert 0.13 < stats.open < 0.17 and (stats.lo, stats.hi) == (1, 6) and stats.longest == 21
    pats = G.generate_patients(spark, 5000, seed=1, as_of=AS_OF)
    assert pats.select("nhs_number").distinct().count() == 5000
    assert pats.where(F.length("nhs_number") != 10).count() == 0
    apts = G.generate_appointments(spark, 20000, 500, seed=1, as_of=AS_OF)
    waits = apts.agg(F.min("waiting_days"), F.max("waiting_days"), F.avg("waiting_days")).first()
    assert waits[0] == 1 and waits[1] == 250 and 120 < waits[2] < 131

"""Probabilistic record linkage: patient records that probably belong to one person.

After Fellegi and Sunter, a pair of records is judged by how much likelier its agreements
are for one person than for two.  Agreement on a rare postcode or birth date says more
than on a common one, so chance agreement is taken from each value's own frequency.
How often records of one person differ is estimated from the pairs themselves by
expectation-maximisation.

Only pairs with one postcode and birth dates at most a day apart are looked at.  Values so
common that no pair sharing them could be likely are left out before pairs are made,
which also bounds the number of records that meet on one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import checkpoint_root

EM_PASSES = 12


def _comparable(patients: DataFrame) -> DataFrame:
    """Records with their values in a plain form, and how many records share each value."""
    plain = patients.select(
        F.col("patient_id").alias("id"), "nhs_number", F.upper(F.substring(F.trim("gender"), 1, 1)).alias("gender"),
        F.col("date_of_birth").alias("born"), F.upper(F.regexp_replace("postcode", r"\s", "")).alias("postcode"))
    plain = plain.where((F.col("postcode") != "") & F.col("born").isNotNull())
    for value in ("postcode", "born"):
        plain = plain.join(plain.groupBy(value).agg(F.count(F.lit(1)).alias(f"same_{value}")), value)
    return plain


def _gender_by_chance(patients: DataFrame) -> tuple[int, dict[str, float]]:
    """Number of records, and how often two records agree, differ or leave gender open by chance."""
    counts = dict(patients.groupBy(F.upper(F.substring(F.trim("gender"), 1, 1))).count().collect())
    n = sum(counts.values())
    unknown = (counts.get("U", 0) + counts.get(None, 0) + counts.get("", 0)) / n if n else 0
    same = sum((c / n) ** 2 for g, c in counts.items() if g not in ("U", None, ""))
    open_ = 1 - (1 - unknown) ** 2
    return n, {"same": max(same, 1e-9), "open": max(open_, 1e-9), "different": max(1 - same - open_, 1e-9)}


def probable_same_patient(patients: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Pairs of records with different national numbers that are likelier one person than two.

    Returns ``patient_id_a`` (the lower id), ``patient_id_b`` and ``match_probability``.
    Records without a postcode or a birth date are in no pair.
    """
    spark = patients.sparkSession
    checkpoint_root(spark)
    n, by_chance = _gender_by_chance(patients)
    records = _comparable(patients)
    # With at most one other record per person, no pair on commoner values reaches even odds.
    records = records.where(F.col("same_postcode") * F.col("same_born") * F.lit(min(by_chance.values())) <= F.lit(n))
    first = records.select(*[F.col(c).alias(f"a_{c}") for c in ("id", "nhs_number", "gender")], "postcode",
                           F.explode(F.array(F.struct(F.col("born").alias("day"), F.lit("same").alias("birth")),
                                             F.struct(F.date_add("born", 1).alias("day"), F.lit("next day").alias("birth")))).alias("key"))
    pairs = (first.select("*", "key.*").join(records.withColumnRenamed("born", "day"), ["postcode", "day"])
             .where((F.col("a_nhs_number") != F.col("nhs_number")) & ((F.col("birth") == "next day") | (F.col("a_id") < F.col("id")))))
    unknown = F.coalesce(F.col("gender").isin("U", ""), F.lit(True)) | F.coalesce(F.col("a_gender").isin("U", ""), F.lit(True))
    gender = F.when(unknown, "open").when(F.col("gender") == F.col("a_gender"), "same").otherwise("different")
    chance = F.create_map(*[F.lit(x) for item in by_chance.items() for x in item])
    pairs = (pairs.withColumn("gender_is", gender)
             .select(F.least("a_id", "id").alias("patient_id_a"), F.greatest("a_id", "id").alias("patient_id_b"),
                     F.concat_ws(", ", "birth", "gender_is").alias("agreement"),
                     (F.col("same_postcode") * F.col("same_born") / F.lit(float(n or 1)) ** 2 * chance[F.col("gender_is")]).alias("if_two"))
             .checkpoint())
    # Pairs alike in agreement and frequencies are judged alike: a short table to learn from.
    kinds = pairs.groupBy("agreement", "if_two").agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    patterns = {f"{b}, {g}": 1 / 6 for b in ("same", "next day") for g in by_chance}
    all_pairs = max(1.0, n * (n - 1) / 2)
    matches = max(1.0, n / 100)

    def probability():
        if_one = F.create_map(*[F.lit(x) for item in patterns.items() for x in item])[F.col("agreement")] * (matches / all_pairs)
        return if_one / (if_one + F.col("if_two") * (1 - matches / all_pairs))

    for _ in range(EM_PASSES):
        found = dict(kinds.groupBy("agreement").agg(F.sum(probability() * F.col("pairs"))).collect())
        total = sum(found.values())
        if not total:
            break
        matches = min(total, all_pairs / 2)
        patterns = {p: max(found.get(p, 0) / total, 1e-6) for p in patterns}
    return (pairs.select("patient_id_a", "patient_id_b", probability().alias("match_probability"))
            .where(F.col("match_probability") >= least_probability))

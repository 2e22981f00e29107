-- Deduplicated patients per gender and age band, every band for every gender.
WITH kept AS (
    SELECT patient_id, gender, CAST(trunc((DATE '2025-03-31' - date_of_birth) / 365.25) AS INT) AS age
    FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients)
    WHERE rn = 1
), banded AS (
    SELECT patient_id, gender,
           CASE WHEN age > 0 AND age <= 18 THEN '0-18'
                WHEN age > 18 AND age <= 40 THEN '19-40'
                WHEN age > 40 AND age <= 65 THEN '41-65'
                WHEN age > 65 AND age <= 120 THEN '66+' END AS age_band
    FROM kept
), bands AS (
    SELECT * FROM (VALUES ('0-18'), ('19-40'), ('41-65'), ('66+')) b(age_band)
), genders AS (SELECT DISTINCT gender FROM kept)
SELECT g.gender, b.age_band,
       CAST((SELECT count(*) FROM banded x WHERE x.gender = g.gender AND x.age_band = b.age_band) AS BIGINT) AS patient_count
FROM genders g, bands b

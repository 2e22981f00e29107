-- Age and age band of every deduplicated patient as of the extract day.
WITH kept AS (
    SELECT patient_id, CAST(trunc((DATE '2025-03-31' - date_of_birth) / 365.25) AS INT) AS age
    FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients)
    WHERE rn = 1
)
SELECT patient_id, age,
       CASE WHEN age > 0 AND age <= 18 THEN '0-18'
            WHEN age > 18 AND age <= 40 THEN '19-40'
            WHEN age > 40 AND age <= 65 THEN '41-65'
            WHEN age > 65 AND age <= 120 THEN '66+' END AS age_band
FROM kept

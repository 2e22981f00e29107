-- The hundred patient ids with most distinct admissions, ranked.
WITH per AS (
    SELECT patient_id, CAST(count(DISTINCT admission_id) AS BIGINT) AS admissions
    FROM admissions GROUP BY patient_id
)
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, patient_id) AS INT) AS rank, patient_id, admissions
FROM per
ORDER BY rank
LIMIT 100

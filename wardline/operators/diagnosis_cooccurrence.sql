WITH has AS (
  SELECT DISTINCT patient_id, upper(substr(diagnosis_code, 1, 3)) AS category FROM admissions
), sizes AS (
  SELECT category, count(*) AS size FROM has GROUP BY category
)
SELECT x.category AS first_category, y.category AS second_category, count(*) AS patients,
       count(*)::DOUBLE * (SELECT count(DISTINCT patient_id) FROM admissions) / (a.size::DOUBLE * b.size) AS lift
FROM has x JOIN has y ON x.patient_id = y.patient_id AND x.category < y.category
JOIN sizes a ON a.category = x.category JOIN sizes b ON b.category = y.category
GROUP BY x.category, y.category, a.size, b.size

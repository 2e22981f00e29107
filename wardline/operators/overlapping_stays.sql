-- Pairs of one patient's admissions whose stays share at least one day (brute force).
WITH stays AS (
    SELECT DISTINCT patient_id, admission_id, admission_date AS s, coalesce(discharge_date, DATE '9999-12-31') AS e
    FROM admissions
    WHERE discharge_date IS NULL OR discharge_date > admission_date
)
SELECT DISTINCT x.patient_id, x.admission_id AS first_admission_id, y.admission_id AS second_admission_id
FROM stays x JOIN stays y
  ON x.patient_id = y.patient_id AND x.admission_id < y.admission_id
 AND x.s < y.e AND y.s < x.e

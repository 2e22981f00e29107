-- Stays open on the extract day that began at least 21 days earlier.
SELECT DISTINCT admission_id, patient_id, department_id, admission_date,
       CAST(DATE '2025-03-31' - admission_date AS INT) AS days_in_hospital
FROM admissions
WHERE admission_date <= DATE '2025-03-31'
  AND (discharge_date IS NULL OR discharge_date > DATE '2025-03-31')
  AND DATE '2025-03-31' - admission_date >= 21

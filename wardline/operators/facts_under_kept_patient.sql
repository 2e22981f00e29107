WITH kept AS (
  SELECT patient_id, min(patient_id) OVER (PARTITION BY nhs_number) AS kept_id FROM patients)
SELECT a.admission_id, coalesce(k.kept_id, a.patient_id) AS patient_id, a.department_id, a.admission_date, a.discharge_date,
       a.admission_type, a.diagnosis_code, a.patient_id AS recorded_patient_id
FROM admissions a LEFT JOIN kept k ON k.patient_id = a.patient_id

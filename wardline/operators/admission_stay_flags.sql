-- Admissions with a known department, their stay length and a 0/1 open-stay flag.
SELECT a.admission_id, a.patient_id, a.department_id, d.hospital_site, d.department_name,
       a.admission_date, a.discharge_date,
       CAST(a.discharge_date - a.admission_date AS INT) AS length_of_stay_days,
       CASE WHEN a.discharge_date IS NULL THEN 1 ELSE 0 END AS is_active_admission
FROM admissions a JOIN departments d ON a.department_id = d.department_id

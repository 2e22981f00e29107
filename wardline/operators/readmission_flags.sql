-- Admissions with a known department, each with the previous row's discharge in the
-- patient's sequence and a 0/1 flag for a return within 0 to 30 days.
WITH known AS (
    SELECT a.*, d.hospital_site, d.department_name
    FROM admissions a JOIN departments d ON a.department_id = d.department_id
), seq AS (
    SELECT *, lag(discharge_date) OVER (
               PARTITION BY patient_id
               ORDER BY admission_date, admission_id, discharge_date NULLS LAST,
                        department_id, admission_type, diagnosis_code) AS previous_discharge_date
    FROM known
)
SELECT admission_id, patient_id, hospital_site, department_name, admission_date, discharge_date,
       previous_discharge_date,
       CAST(admission_date - previous_discharge_date AS INT) AS days_since_previous_discharge,
       CASE WHEN admission_date - previous_discharge_date BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS is_30_day_readmission
FROM seq

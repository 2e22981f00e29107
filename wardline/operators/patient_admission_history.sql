-- Every admission of a known patient in a known department, numbered in date order,
-- with the previous row's discharge and the gap since it.
WITH base AS (
    SELECT a.patient_id, p.nhs_number, a.admission_id, d.hospital_site, d.department_name,
           a.admission_date, a.discharge_date, a.department_id, a.admission_type, a.diagnosis_code
    FROM admissions a
    JOIN patients p ON a.patient_id = p.patient_id
    JOIN departments d ON a.department_id = d.department_id
), seq AS (
    SELECT *,
           CAST(row_number() OVER w AS INT) AS admission_sequence,
           lag(discharge_date) OVER w AS previous_discharge_date
    FROM base
    WINDOW w AS (PARTITION BY patient_id
                 ORDER BY admission_date, admission_id, discharge_date NULLS LAST,
                          department_id, admission_type, diagnosis_code)
)
SELECT patient_id, nhs_number, admission_id, hospital_site, department_name, admission_date,
       discharge_date, admission_sequence, previous_discharge_date,
       CAST(admission_date - previous_discharge_date AS INT) AS days_since_previous_discharge
FROM seq
ORDER BY patient_id, admission_sequence

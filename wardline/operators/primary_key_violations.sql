-- Key values (first column) that are null or held by more than one row.
WITH k AS (
    SELECT 'departments' AS table_name, department_id AS key_value,
           count(*) AS row_count, count(DISTINCT (department_id, hospital_site, department_name, specialty)) AS distinct_rows
    FROM departments GROUP BY department_id
    UNION ALL
    SELECT 'patients', patient_id, count(*),
           count(DISTINCT (patient_id, nhs_number, gender, date_of_birth, postcode))
    FROM patients GROUP BY patient_id
    UNION ALL
    SELECT 'admissions', admission_id, count(*),
           count(DISTINCT (admission_id, patient_id, department_id, admission_date, discharge_date, admission_type, diagnosis_code))
    FROM admissions GROUP BY admission_id
    UNION ALL
    SELECT 'appointments', appointment_id, count(*),
           count(DISTINCT (appointment_id, patient_id, department_id, appointment_date, status, waiting_days))
    FROM appointments GROUP BY appointment_id
)
SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE key_value IS NULL OR row_count > 1

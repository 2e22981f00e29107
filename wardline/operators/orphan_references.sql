-- Fact rows and distinct ids whose department or patient id matches nothing.
SELECT 'admissions' AS table_name, 'department_id' AS reference_column,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT department_id) AS BIGINT) AS orphan_ids
FROM admissions WHERE department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'admissions', 'patient_id', count(*), count(DISTINCT patient_id)
FROM admissions WHERE patient_id NOT IN (SELECT patient_id FROM patients)
UNION ALL
SELECT 'appointments', 'department_id', count(*), count(DISTINCT department_id)
FROM appointments WHERE department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'appointments', 'patient_id', count(*), count(DISTINCT patient_id)
FROM appointments WHERE patient_id NOT IN (SELECT patient_id FROM patients)

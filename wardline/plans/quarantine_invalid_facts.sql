-- Distinct fact rows failing at least one check, with the reasons in alphabetical order.
WITH adm AS (SELECT DISTINCT * FROM admissions),
apt AS (SELECT DISTINCT * FROM appointments),
adm_flags AS (
    SELECT 'admissions' AS table_name, admission_id AS key_value,
           list_filter([
             CASE WHEN count(*) OVER (PARTITION BY admission_id) > 1 THEN 'duplicate_key' END,
             CASE WHEN admission_id IS NULL OR patient_id IS NULL OR department_id IS NULL OR admission_date IS NULL
                       OR admission_type IS NULL OR diagnosis_code IS NULL THEN 'null_required' END,
             CASE WHEN length(admission_type) > 50 OR length(diagnosis_code) > 20 THEN 'too_long' END,
             CASE WHEN department_id NOT IN (SELECT department_id FROM departments) OR department_id IS NULL
                  THEN 'unknown_department' END,
             CASE WHEN patient_id NOT IN (SELECT patient_id FROM patients) OR patient_id IS NULL
                  THEN 'unknown_patient' END], lambda x: x IS NOT NULL) AS reasons
    FROM adm
),
apt_flags AS (
    SELECT 'appointments' AS table_name, appointment_id AS key_value,
           list_filter([
             CASE WHEN count(*) OVER (PARTITION BY appointment_id) > 1 THEN 'duplicate_key' END,
             CASE WHEN appointment_id IS NULL OR patient_id IS NULL OR department_id IS NULL
                       OR appointment_date IS NULL OR status IS NULL OR waiting_days IS NULL THEN 'null_required' END,
             CASE WHEN length(status) > 50 THEN 'too_long' END,
             CASE WHEN department_id NOT IN (SELECT department_id FROM departments) OR department_id IS NULL
                  THEN 'unknown_department' END,
             CASE WHEN patient_id NOT IN (SELECT patient_id FROM patients) OR patient_id IS NULL
                  THEN 'unknown_patient' END], lambda x: x IS NOT NULL) AS reasons
    FROM apt
)
SELECT * FROM adm_flags WHERE len(reasons) > 0
UNION ALL
SELECT * FROM apt_flags WHERE len(reasons) > 0

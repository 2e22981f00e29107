-- Validation profile of the raw extracts: every field as text, a field missing when empty
-- or one of the usual missing-value tokens; one row per source table.
WITH cleaned_departments AS (
    SELECT CASE WHEN (CAST(department_id AS VARCHAR) IS NULL OR CAST(department_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(department_id AS VARCHAR) END AS department_id,
           CASE WHEN (CAST(hospital_site AS VARCHAR) IS NULL OR CAST(hospital_site AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(hospital_site AS VARCHAR) END AS hospital_site,
           CASE WHEN (CAST(department_name AS VARCHAR) IS NULL OR CAST(department_name AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(department_name AS VARCHAR) END AS department_name,
           CASE WHEN (CAST(specialty AS VARCHAR) IS NULL OR CAST(specialty AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(specialty AS VARCHAR) END AS specialty
    FROM departments
),
cleaned_patients AS (
    SELECT CASE WHEN (CAST(patient_id AS VARCHAR) IS NULL OR CAST(patient_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(patient_id AS VARCHAR) END AS patient_id,
           CASE WHEN (CAST(nhs_number AS VARCHAR) IS NULL OR CAST(nhs_number AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(nhs_number AS VARCHAR) END AS nhs_number,
           CASE WHEN (CAST(gender AS VARCHAR) IS NULL OR CAST(gender AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(gender AS VARCHAR) END AS gender,
           CASE WHEN (CAST(date_of_birth AS VARCHAR) IS NULL OR CAST(date_of_birth AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(date_of_birth AS VARCHAR) END AS date_of_birth,
           CASE WHEN (CAST(postcode AS VARCHAR) IS NULL OR CAST(postcode AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(postcode AS VARCHAR) END AS postcode
    FROM patients
),
cleaned_admissions AS (
    SELECT CASE WHEN (CAST(admission_id AS VARCHAR) IS NULL OR CAST(admission_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(admission_id AS VARCHAR) END AS admission_id,
           CASE WHEN (CAST(patient_id AS VARCHAR) IS NULL OR CAST(patient_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(patient_id AS VARCHAR) END AS patient_id,
           CASE WHEN (CAST(department_id AS VARCHAR) IS NULL OR CAST(department_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(department_id AS VARCHAR) END AS department_id,
           CASE WHEN (CAST(admission_date AS VARCHAR) IS NULL OR CAST(admission_date AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(admission_date AS VARCHAR) END AS admission_date,
           CASE WHEN (CAST(discharge_date AS VARCHAR) IS NULL OR CAST(discharge_date AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(discharge_date AS VARCHAR) END AS discharge_date,
           CASE WHEN (CAST(admission_type AS VARCHAR) IS NULL OR CAST(admission_type AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(admission_type AS VARCHAR) END AS admission_type,
           CASE WHEN (CAST(diagnosis_code AS VARCHAR) IS NULL OR CAST(diagnosis_code AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(diagnosis_code AS VARCHAR) END AS diagnosis_code
    FROM admissions
),
cleaned_appointments AS (
    SELECT CASE WHEN (CAST(appointment_id AS VARCHAR) IS NULL OR CAST(appointment_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(appointment_id AS VARCHAR) END AS appointment_id,
           CASE WHEN (CAST(patient_id AS VARCHAR) IS NULL OR CAST(patient_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(patient_id AS VARCHAR) END AS patient_id,
           CASE WHEN (CAST(department_id AS VARCHAR) IS NULL OR CAST(department_id AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(department_id AS VARCHAR) END AS department_id,
           CASE WHEN (CAST(appointment_date AS VARCHAR) IS NULL OR CAST(appointment_date AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(appointment_date AS VARCHAR) END AS appointment_date,
           CASE WHEN (CAST(status AS VARCHAR) IS NULL OR CAST(status AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(status AS VARCHAR) END AS status,
           CASE WHEN (CAST(waiting_days AS VARCHAR) IS NULL OR CAST(waiting_days AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE CAST(waiting_days AS VARCHAR) END AS waiting_days
    FROM appointments
)
SELECT 'departments' AS table_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(4 AS BIGINT) AS column_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_departments)) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE hospital_site IS NULL) + count(*) FILTER (WHERE department_name IS NULL) + count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS total_null_values,
       CAST(count(*) FILTER (WHERE department_id IS NULL) AS BIGINT) AS nulls_department_id,
       CAST(count(*) FILTER (WHERE hospital_site IS NULL) AS BIGINT) AS nulls_hospital_site,
       CAST(count(*) FILTER (WHERE department_name IS NULL) AS BIGINT) AS nulls_department_name,
       CAST(count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS nulls_specialty,
       CAST(NULL AS BIGINT) AS nulls_patient_id,
       CAST(NULL AS BIGINT) AS nulls_nhs_number,
       CAST(NULL AS BIGINT) AS nulls_gender,
       CAST(NULL AS BIGINT) AS nulls_date_of_birth,
       CAST(NULL AS BIGINT) AS nulls_postcode,
       CAST(NULL AS BIGINT) AS nulls_admission_id,
       CAST(NULL AS BIGINT) AS nulls_admission_date,
       CAST(NULL AS BIGINT) AS nulls_discharge_date,
       CAST(NULL AS BIGINT) AS nulls_admission_type,
       CAST(NULL AS BIGINT) AS nulls_diagnosis_code,
       CAST(NULL AS BIGINT) AS nulls_appointment_id,
       CAST(NULL AS BIGINT) AS nulls_appointment_date,
       CAST(NULL AS BIGINT) AS nulls_status,
       CAST(NULL AS BIGINT) AS nulls_waiting_days
FROM cleaned_departments
UNION ALL
SELECT 'patients' AS table_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(5 AS BIGINT) AS column_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_patients)) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE nhs_number IS NULL) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE date_of_birth IS NULL) + count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS total_null_values,
       CAST(NULL AS BIGINT) AS nulls_department_id,
       CAST(NULL AS BIGINT) AS nulls_hospital_site,
       CAST(NULL AS BIGINT) AS nulls_department_name,
       CAST(NULL AS BIGINT) AS nulls_specialty,
       CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS nulls_patient_id,
       CAST(count(*) FILTER (WHERE nhs_number IS NULL) AS BIGINT) AS nulls_nhs_number,
       CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS nulls_gender,
       CAST(count(*) FILTER (WHERE date_of_birth IS NULL) AS BIGINT) AS nulls_date_of_birth,
       CAST(count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS nulls_postcode,
       CAST(NULL AS BIGINT) AS nulls_admission_id,
       CAST(NULL AS BIGINT) AS nulls_admission_date,
       CAST(NULL AS BIGINT) AS nulls_discharge_date,
       CAST(NULL AS BIGINT) AS nulls_admission_type,
       CAST(NULL AS BIGINT) AS nulls_diagnosis_code,
       CAST(NULL AS BIGINT) AS nulls_appointment_id,
       CAST(NULL AS BIGINT) AS nulls_appointment_date,
       CAST(NULL AS BIGINT) AS nulls_status,
       CAST(NULL AS BIGINT) AS nulls_waiting_days
FROM cleaned_patients
UNION ALL
SELECT 'admissions' AS table_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(7 AS BIGINT) AS column_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_admissions)) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE admission_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE admission_date IS NULL) + count(*) FILTER (WHERE discharge_date IS NULL) + count(*) FILTER (WHERE admission_type IS NULL) + count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS total_null_values,
       CAST(count(*) FILTER (WHERE department_id IS NULL) AS BIGINT) AS nulls_department_id,
       CAST(NULL AS BIGINT) AS nulls_hospital_site,
       CAST(NULL AS BIGINT) AS nulls_department_name,
       CAST(NULL AS BIGINT) AS nulls_specialty,
       CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS nulls_patient_id,
       CAST(NULL AS BIGINT) AS nulls_nhs_number,
       CAST(NULL AS BIGINT) AS nulls_gender,
       CAST(NULL AS BIGINT) AS nulls_date_of_birth,
       CAST(NULL AS BIGINT) AS nulls_postcode,
       CAST(count(*) FILTER (WHERE admission_id IS NULL) AS BIGINT) AS nulls_admission_id,
       CAST(count(*) FILTER (WHERE admission_date IS NULL) AS BIGINT) AS nulls_admission_date,
       CAST(count(*) FILTER (WHERE discharge_date IS NULL) AS BIGINT) AS nulls_discharge_date,
       CAST(count(*) FILTER (WHERE admission_type IS NULL) AS BIGINT) AS nulls_admission_type,
       CAST(count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS nulls_diagnosis_code,
       CAST(NULL AS BIGINT) AS nulls_appointment_id,
       CAST(NULL AS BIGINT) AS nulls_appointment_date,
       CAST(NULL AS BIGINT) AS nulls_status,
       CAST(NULL AS BIGINT) AS nulls_waiting_days
FROM cleaned_admissions
UNION ALL
SELECT 'appointments' AS table_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(6 AS BIGINT) AS column_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned_appointments)) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE appointment_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE appointment_date IS NULL) + count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE waiting_days IS NULL) AS BIGINT) AS total_null_values,
       CAST(count(*) FILTER (WHERE department_id IS NULL) AS BIGINT) AS nulls_department_id,
       CAST(NULL AS BIGINT) AS nulls_hospital_site,
       CAST(NULL AS BIGINT) AS nulls_department_name,
       CAST(NULL AS BIGINT) AS nulls_specialty,
       CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS nulls_patient_id,
       CAST(NULL AS BIGINT) AS nulls_nhs_number,
       CAST(NULL AS BIGINT) AS nulls_gender,
       CAST(NULL AS BIGINT) AS nulls_date_of_birth,
       CAST(NULL AS BIGINT) AS nulls_postcode,
       CAST(NULL AS BIGINT) AS nulls_admission_id,
       CAST(NULL AS BIGINT) AS nulls_admission_date,
       CAST(NULL AS BIGINT) AS nulls_discharge_date,
       CAST(NULL AS BIGINT) AS nulls_admission_type,
       CAST(NULL AS BIGINT) AS nulls_diagnosis_code,
       CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS nulls_appointment_id,
       CAST(count(*) FILTER (WHERE appointment_date IS NULL) AS BIGINT) AS nulls_appointment_date,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS nulls_status,
       CAST(count(*) FILTER (WHERE waiting_days IS NULL) AS BIGINT) AS nulls_waiting_days
FROM cleaned_appointments

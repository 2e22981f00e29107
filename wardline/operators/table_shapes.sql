-- Rows, columns and null cells of each source table.
SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count,
       CAST(count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE hospital_site IS NULL)
          + count(*) FILTER (WHERE department_name IS NULL) + count(*) FILTER (WHERE specialty IS NULL) AS BIGINT)
       AS total_null_values
FROM departments
UNION ALL
SELECT 'patients', count(*), 5,
       count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE nhs_number IS NULL)
     + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE date_of_birth IS NULL)
     + count(*) FILTER (WHERE postcode IS NULL)
FROM patients
UNION ALL
SELECT 'admissions', count(*), 7,
       count(*) FILTER (WHERE admission_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL)
     + count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE admission_date IS NULL)
     + count(*) FILTER (WHERE discharge_date IS NULL) + count(*) FILTER (WHERE admission_type IS NULL)
     + count(*) FILTER (WHERE diagnosis_code IS NULL)
FROM admissions
UNION ALL
SELECT 'appointments', count(*), 6,
       count(*) FILTER (WHERE appointment_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL)
     + count(*) FILTER (WHERE department_id IS NULL) + count(*) FILTER (WHERE appointment_date IS NULL)
     + count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE waiting_days IS NULL)
FROM appointments

-- Rows landed per source table under the extract day.
SELECT 'departments' AS table_name, DATE '2025-03-31' AS load_date, CAST(count(*) AS BIGINT) AS row_count FROM departments
UNION ALL SELECT 'patients', DATE '2025-03-31', count(*) FROM patients
UNION ALL SELECT 'admissions', DATE '2025-03-31', count(*) FROM admissions
UNION ALL SELECT 'appointments', DATE '2025-03-31', count(*) FROM appointments

-- Rows, distinct rows and repeated rows of each source table.
SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS BIGINT) AS duplicate_rows
FROM departments
UNION ALL
SELECT 'patients', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) FROM patients
UNION ALL
SELECT 'admissions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) FROM admissions
UNION ALL
SELECT 'appointments', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)) FROM appointments

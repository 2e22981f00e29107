-- Rows written per layer and table by one daily refresh.
WITH kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients)
    WHERE rn = 1
)
SELECT 'raw' AS layer, 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM departments
UNION ALL SELECT 'raw', 'patients', count(*) FROM patients
UNION ALL SELECT 'raw', 'admissions', count(*) FROM admissions
UNION ALL SELECT 'raw', 'appointments', count(*) FROM appointments
UNION ALL SELECT 'bronze', 'departments', count(*) FROM departments
UNION ALL SELECT 'bronze', 'patients', count(*) FROM patients
UNION ALL SELECT 'bronze', 'admissions', count(*) FROM admissions
UNION ALL SELECT 'bronze', 'appointments', count(*) FROM appointments
UNION ALL SELECT 'silver', 'departments', count(*) FROM departments
UNION ALL SELECT 'silver', 'patients', count(*) FROM kept
UNION ALL SELECT 'silver', 'admissions', count(*) FROM admissions
UNION ALL SELECT 'silver', 'appointments', count(*) FROM appointments
UNION ALL SELECT 'gold', 'admission_kpis', count(*) FROM (SELECT DISTINCT d.hospital_site, d.department_name
                                                         FROM admissions a JOIN departments d USING (department_id))
UNION ALL SELECT 'gold', 'waiting_list_kpis', count(*) FROM (SELECT DISTINCT d.hospital_site, d.department_name
                                                            FROM appointments ap JOIN departments d USING (department_id))
UNION ALL SELECT 'gold', 'patient_demographics', 4 * count(DISTINCT gender) FROM kept

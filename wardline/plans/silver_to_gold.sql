-- Rows written to each gold table.
SELECT 'admission_kpis' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT d.hospital_site, d.department_name
                                   FROM admissions a JOIN departments d USING (department_id))) AS BIGINT) AS row_count
UNION ALL
SELECT 'waiting_list_kpis',
       (SELECT count(*) FROM (SELECT DISTINCT d.hospital_site, d.department_name
                              FROM appointments ap JOIN departments d USING (department_id)))
UNION ALL
SELECT 'patient_demographics',
       4 * (SELECT count(DISTINCT gender) FROM
            (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients) WHERE rn = 1)

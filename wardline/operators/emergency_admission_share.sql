-- Share of admissions per site and department name whose type is exactly Emergency.
SELECT d.hospital_site, d.department_name,
       CAST(count(*) AS BIGINT) AS total_admissions,
       CAST(count(*) FILTER (WHERE a.admission_type = 'Emergency') AS BIGINT) AS emergency_admissions,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE a.admission_type = 'Emergency') / count(*) AS emergency_share_percent
FROM admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY 1, 2

-- Admissions per hospital site and department name: rows, mean stay of
-- discharged rows, open stays.  Unknown departments are left out.
SELECT d.hospital_site,
       d.department_name,
       CAST(count(*) AS BIGINT) AS total_admissions,
       avg(CAST(a.discharge_date - a.admission_date AS DOUBLE)) AS avg_length_of_stay_days,
       CAST(count(*) FILTER (WHERE a.discharge_date IS NULL) AS BIGINT) AS active_admissions
FROM admissions a
JOIN departments d ON a.department_id = d.department_id
GROUP BY d.hospital_site, d.department_name

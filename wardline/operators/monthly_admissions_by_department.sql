-- Admissions, discharges and mean stay per site, department name and month of admission.
SELECT d.hospital_site, d.department_name,
       CAST(date_trunc('month', a.admission_date) AS DATE) AS admission_month,
       CAST(count(*) AS BIGINT) AS total_admissions,
       CAST(count(a.discharge_date) AS BIGINT) AS discharged_admissions,
       avg(CAST(a.discharge_date - a.admission_date AS DOUBLE)) AS avg_length_of_stay_days
FROM admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY 1, 2, 3

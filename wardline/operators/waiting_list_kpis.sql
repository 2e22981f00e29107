-- Appointments per hospital site and department name with 18-week breaches and mean wait.
SELECT d.hospital_site,
       d.department_name,
       CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count(*) FILTER (WHERE ap.waiting_days > 126) AS BIGINT) AS patients_over_18_weeks,
       avg(CAST(ap.waiting_days AS DOUBLE)) AS avg_waiting_days
FROM appointments ap
JOIN departments d ON ap.department_id = d.department_id
GROUP BY d.hospital_site, d.department_name

-- Waiting-list pressure per hospital site and department name, most breaches first.
SELECT d.hospital_site,
       d.department_name,
       CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count(*) FILTER (WHERE ap.waiting_days > 126) AS BIGINT) AS patients_over_18_weeks,
       avg(CAST(ap.waiting_days AS DOUBLE)) AS avg_waiting_days,
       CAST(max(ap.waiting_days) AS INT) AS max_waiting_days
FROM appointments ap
JOIN departments d ON ap.department_id = d.department_id
GROUP BY d.hospital_site, d.department_name
ORDER BY patients_over_18_weeks DESC

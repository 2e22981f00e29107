-- Appointments and mean recorded wait per site, department name and exact status.
SELECT d.hospital_site, d.department_name, ap.status,
       CAST(count(*) AS BIGINT) AS appointments,
       avg(CAST(ap.waiting_days AS DOUBLE)) AS avg_waiting_days
FROM appointments ap JOIN departments d ON ap.department_id = d.department_id
GROUP BY 1, 2, 3

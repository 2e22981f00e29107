-- Appointments scheduled after the extract day per site and department name.
SELECT d.hospital_site, d.department_name,
       CAST(count(*) AS BIGINT) AS scheduled_appointments,
       CAST(count(*) FILTER (WHERE ap.waiting_days > 126) AS BIGINT) AS over_18_weeks,
       avg(CAST(ap.waiting_days AS DOUBLE)) AS avg_waiting_days,
       min(ap.appointment_date) AS first_appointment_date,
       max(ap.appointment_date) AS last_appointment_date
FROM appointments ap JOIN departments d ON ap.department_id = d.department_id
WHERE ap.appointment_date > DATE '2025-03-31' AND ap.status = 'Scheduled'
GROUP BY 1, 2

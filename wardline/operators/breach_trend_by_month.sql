-- Monthly 18-week breaches per site and department name.
SELECT d.hospital_site, d.department_name,
       CAST(date_trunc('month', ap.appointment_date) AS DATE) AS appointment_month,
       CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count(*) FILTER (WHERE ap.waiting_days > 126) AS BIGINT) AS breaches,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE ap.waiting_days > 126) / count(*) AS breach_rate_percent
FROM appointments ap JOIN departments d ON ap.department_id = d.department_id
GROUP BY 1, 2, 3

-- Share of appointments up to the extract day with status exactly DNA.
SELECT d.hospital_site, d.department_name,
       CAST(count(*) AS BIGINT) AS past_appointments,
       CAST(count(*) FILTER (WHERE ap.status = 'DNA') AS BIGINT) AS dna_appointments,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE ap.status = 'DNA') / count(*) AS dna_rate_percent
FROM appointments ap JOIN departments d ON ap.department_id = d.department_id
WHERE ap.appointment_date <= DATE '2025-03-31'
GROUP BY 1, 2

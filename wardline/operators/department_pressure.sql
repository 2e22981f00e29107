-- Pressure score per department row, highest first with nulls last.
WITH adm AS (
    SELECT department_id,
           CAST(count(*) AS BIGINT) AS total_admissions,
           CAST(count(*) FILTER (WHERE discharge_date IS NULL) AS BIGINT) AS active_admissions
    FROM admissions GROUP BY department_id
), wait AS (
    SELECT department_id,
           CAST(count(*) AS BIGINT) AS total_appointments,
           CAST(count(*) FILTER (WHERE waiting_days > 126) AS BIGINT) AS over_18_week_waits,
           avg(CAST(waiting_days AS DOUBLE)) AS avg_waiting_days
    FROM appointments GROUP BY department_id
)
SELECT d.hospital_site, d.department_name,
       a.total_admissions, a.active_admissions,
       w.total_appointments, w.over_18_week_waits, w.avg_waiting_days,
       a.active_admissions * 2 + w.over_18_week_waits * 1.5 + w.avg_waiting_days / 10.0 AS department_pressure_score
FROM departments d
LEFT JOIN adm a ON d.department_id = a.department_id
LEFT JOIN wait w ON d.department_id = w.department_id
ORDER BY department_pressure_score DESC NULLS LAST

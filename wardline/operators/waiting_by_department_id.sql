-- Appointment rows, 18-week breaches and mean wait per department id, unknown ids included.
SELECT department_id,
       CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count(*) FILTER (WHERE waiting_days > 126) AS BIGINT) AS over_18_week_waits,
       avg(CAST(waiting_days AS DOUBLE)) AS avg_waiting_days
FROM appointments
GROUP BY department_id

-- Admission rows and open stays per department id, unknown ids included.
SELECT department_id,
       CAST(count(*) AS BIGINT) AS total_admissions,
       CAST(count(*) FILTER (WHERE discharge_date IS NULL) AS BIGINT) AS active_admissions
FROM admissions
GROUP BY department_id

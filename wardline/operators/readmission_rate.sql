-- 30-day readmission rate per hospital site and department name, highest first.
WITH known AS (
    SELECT a.*, d.hospital_site, d.department_name
    FROM admissions a JOIN departments d ON a.department_id = d.department_id
), seq AS (
    SELECT *, lag(discharge_date) OVER (
               PARTITION BY patient_id
               ORDER BY admission_date, admission_id, discharge_date NULLS LAST,
                        department_id, admission_type, diagnosis_code) AS previous_discharge_date
    FROM known
), flagged AS (
    SELECT *, CASE WHEN admission_date - previous_discharge_date BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS flag
    FROM seq
)
SELECT hospital_site, department_name,
       CAST(count(*) AS BIGINT) AS total_admissions,
       CAST(sum(flag) AS BIGINT) AS readmissions_30_day,
       CAST(sum(flag) AS DOUBLE) * 100.0 / count(*) AS readmission_rate_percent
FROM flagged
GROUP BY hospital_site, department_name
ORDER BY readmission_rate_percent DESC

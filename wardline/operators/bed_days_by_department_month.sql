-- Occupied bed-days per department and month over the span of admission dates (brute force).
WITH span AS (SELECT min(admission_date) AS lo, max(admission_date) AS hi FROM admissions),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS census_date FROM span
),
grid AS (SELECT d.department_id, days.census_date FROM departments d, days),
rows AS (SELECT DISTINCT admission_id, department_id, admission_date, discharge_date FROM admissions),
census AS (
    SELECT g.department_id, g.census_date, count(DISTINCT r.admission_id) AS occupied_beds
    FROM grid g
    LEFT JOIN rows r
      ON r.department_id = g.department_id
     AND r.admission_date <= g.census_date
     AND (r.discharge_date IS NULL OR r.discharge_date > g.census_date)
    GROUP BY g.department_id, g.census_date
)
SELECT department_id, CAST(date_trunc('month', census_date) AS DATE) AS census_month,
       CAST(sum(occupied_beds) AS BIGINT) AS bed_days, CAST(count(*) AS BIGINT) AS census_days
FROM census GROUP BY 1, 2

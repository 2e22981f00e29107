-- The ten site and department pairs with most 18-week breaches, ranked.
WITH report AS (
    SELECT d.hospital_site,
           d.department_name,
           CAST(count(*) AS BIGINT) AS total_appointments,
           CAST(count(*) FILTER (WHERE ap.waiting_days > 126) AS BIGINT) AS patients_over_18_weeks,
           avg(CAST(ap.waiting_days AS DOUBLE)) AS avg_waiting_days,
           CAST(max(ap.waiting_days) AS INT) AS max_waiting_days
    FROM appointments ap
    JOIN departments d ON ap.department_id = d.department_id
    GROUP BY d.hospital_site, d.department_name
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY patients_over_18_weeks DESC, hospital_site, department_name) AS INT) AS rank,
           *
    FROM report
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank

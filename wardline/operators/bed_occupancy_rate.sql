WITH days AS (
  SELECT unnest(generate_series(min(admission_date)::TIMESTAMP, max(admission_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS census_date
  FROM admissions
), beds_used AS (
  SELECT department_id, census_date, count(DISTINCT admission_id) AS occupied
  FROM days JOIN admissions ON admission_date <= census_date AND (discharge_date IS NULL OR discharge_date > census_date)
  GROUP BY ALL
), beds_there AS (
  SELECT department_id, census_date, sum(coalesce(beds, 0)) AS capacity
  FROM days JOIN wards ON opened_on <= census_date AND (closed_on IS NULL OR closed_on > census_date)
  GROUP BY ALL
)
SELECT department_id, census_date, coalesce(occupied, 0) AS occupied_beds, coalesce(capacity, 0)::BIGINT AS bed_capacity,
       CASE WHEN capacity > 0 THEN 100.0::DOUBLE * coalesce(occupied, 0) / capacity END AS occupancy_percent
FROM departments CROSS JOIN days LEFT JOIN beds_used USING (department_id, census_date) LEFT JOIN beds_there USING (department_id, census_date)

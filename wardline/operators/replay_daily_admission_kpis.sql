WITH changes AS (
  SELECT * FROM admission_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), days AS (
  SELECT unnest(generate_series(min(changed_at)::DATE::TIMESTAMP, max(changed_at)::DATE::TIMESTAMP, INTERVAL 1 DAY))::DATE AS kpi_date FROM changes
), latest AS (
  SELECT kpi_date, changes.* FROM days JOIN changes ON changed_at::DATE <= kpi_date
  QUALIFY row_number() OVER (PARTITION BY kpi_date, admission_id ORDER BY changed_at DESC, change_id DESC) = 1
), state AS (
  SELECT kpi_date, department_id, admission_date, discharge_date FROM days CROSS JOIN (SELECT DISTINCT * FROM admissions) a
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.kpi_date = days.kpi_date AND l.admission_id = a.admission_id)
  UNION ALL
  SELECT kpi_date, department_id, admission_date, discharge_date FROM latest WHERE op <> 'DELETE'
)
SELECT kpi_date, hospital_site, department_name, count(*) AS total_admissions,
       avg(discharge_date - admission_date) AS avg_length_of_stay_days, count(*) FILTER (discharge_date IS NULL) AS active_admissions
FROM state JOIN departments USING (department_id) GROUP BY ALL

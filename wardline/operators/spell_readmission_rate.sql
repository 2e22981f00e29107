WITH stays AS (
  SELECT DISTINCT patient_id, admission_id, admission_date, discharge_date, department_id FROM admissions
), ordered AS (
  SELECT *, row_number() OVER w AS pos,
         max(coalesce(discharge_date, DATE '9999-12-31')) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM stays
  WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id, discharge_date NULLS LAST, department_id)
), runs AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR admission_date > latest THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY pos) AS run
  FROM ordered
), spells AS (
  SELECT patient_id, run, arg_min(department_id, pos) AS department_id, min(admission_date) AS starts,
         max(coalesce(discharge_date, DATE '9999-12-31')) AS ends
  FROM runs GROUP BY patient_id, run
), flagged AS (
  SELECT *, coalesce(starts - lag(ends) OVER (PARTITION BY patient_id ORDER BY run) BETWEEN 0 AND 30, false) AS again FROM spells
)
SELECT hospital_site, department_name, count(*) AS total_spells, count(*) FILTER (again) AS readmissions_30_day,
       100.0::DOUBLE * count(*) FILTER (again) / count(*) AS readmission_rate_percent
FROM flagged JOIN departments USING (department_id) GROUP BY ALL

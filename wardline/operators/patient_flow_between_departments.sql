WITH stays AS (
  SELECT DISTINCT patient_id, admission_id, admission_date, discharge_date, department_id FROM admissions
), ordered AS (
  SELECT *, lag(department_id) OVER w AS before,
         max(coalesce(discharge_date, DATE '9999-12-31')) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM stays
  WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id, discharge_date NULLS LAST, department_id)
)
SELECT before AS from_department_id, department_id AS to_department_id, count(*) AS moves, count(DISTINCT patient_id) AS patients
FROM ordered WHERE admission_date <= latest AND before <> department_id GROUP BY ALL

WITH stays AS (
  SELECT hospital_site, department_name, coalesce(discharge_date <= DATE '2025-03-31', false) AS ended,
         datediff('day', admission_date, CASE WHEN discharge_date <= DATE '2025-03-31' THEN discharge_date ELSE DATE '2025-03-31' END) AS days
  FROM admissions JOIN departments USING (department_id)
  WHERE admission_date <= DATE '2025-03-31'),
ends AS (
  SELECT hospital_site, department_name, days, count(*) AS discharged
  FROM stays WHERE ended AND days >= 0 GROUP BY ALL),
risk AS (
  SELECT e.hospital_site, e.department_name, e.days, any_value(e.discharged) AS discharged, count(*) AS at_risk
  FROM ends e JOIN stays s ON s.hospital_site = e.hospital_site AND s.department_name = e.department_name AND s.days >= e.days
  GROUP BY ALL),
curve AS (
  SELECT r.hospital_site, r.department_name, r.days, any_value(r.at_risk) AS at_risk, any_value(r.discharged) AS discharged,
         product(1 - b.discharged / b.at_risk) AS share
  FROM risk r JOIN risk b ON b.hospital_site = r.hospital_site AND b.department_name = r.department_name AND b.days <= r.days
  GROUP BY ALL)
SELECT hospital_site, department_name, days AS stay_days, at_risk, discharged, share AS share_still_in,
       min(CASE WHEN share <= 0.5 + 1e-9 THEN days END) OVER (PARTITION BY hospital_site, department_name) AS median_stay_days
FROM curve

WITH events AS (
  SELECT department_id, date_trunc('month', admission_date)::DATE AS month, patient_id, admission_id, NULL AS appointment_id, NULL AS waiting_days
  FROM admissions
  UNION ALL
  SELECT department_id, date_trunc('month', appointment_date)::DATE, patient_id, NULL, appointment_id, waiting_days FROM appointments
)
SELECT hospital_site, department_name, month, count(DISTINCT admission_id) AS admissions, count(DISTINCT appointment_id) AS appointments,
       count(DISTINCT appointment_id) FILTER (waiting_days > 126) AS over_18_weeks, count(DISTINCT patient_id) AS patients
FROM events JOIN departments USING (department_id)
GROUP BY GROUPING SETS ((hospital_site, department_name, month), (hospital_site, month), (month), (hospital_site, department_name), (hospital_site), ())

WITH discharges AS (
  SELECT DISTINCT admission_id, patient_id, department_id, discharge_date FROM admissions WHERE discharge_date IS NOT NULL
), following AS (
  SELECT d.*, arg_min(a.status, (a.appointment_date, a.appointment_id)) AS status
  FROM discharges d LEFT JOIN appointments a ON a.patient_id = d.patient_id AND a.appointment_date > d.discharge_date
  GROUP BY ALL
)
SELECT hospital_site, department_name, count(*) AS discharges, count(*) FILTER (WHERE status = 'DNA') AS missed_next_appointment
FROM following JOIN departments USING (department_id)
GROUP BY ALL

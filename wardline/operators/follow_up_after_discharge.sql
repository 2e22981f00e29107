WITH discharges AS (
  SELECT DISTINCT admission_id, patient_id, department_id, discharge_date FROM admissions WHERE discharge_date IS NOT NULL
), visits AS (
  SELECT d.*, min((appointment_date, appointment_id)) AS visit
  FROM discharges d LEFT JOIN appointments a
    ON a.patient_id = d.patient_id AND a.status = 'Completed' AND a.appointment_date > d.discharge_date
  GROUP BY ALL
)
SELECT admission_id, patient_id, department_id, discharge_date,
       CASE WHEN visit[1] IS NOT NULL THEN visit[2] END AS follow_up_appointment_id, visit[1] AS follow_up_date,
       visit[1] - discharge_date AS days_to_follow_up
FROM visits

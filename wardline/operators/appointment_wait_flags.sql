-- Appointments with a known department and a 0/1 flag for waits over 18 weeks.
SELECT ap.appointment_id, ap.patient_id, ap.department_id, d.hospital_site, d.department_name,
       ap.appointment_date, ap.status, ap.waiting_days,
       CASE WHEN ap.waiting_days > 126 THEN 1 ELSE 0 END AS over_18_weeks
FROM appointments ap JOIN departments d ON ap.department_id = d.department_id

-- One row per patient record with distinct admissions, open ones, last admission,
-- distinct appointments and distinct appointments waiting over 18 weeks.
WITH adm AS (
    SELECT patient_id,
           CAST(count(DISTINCT admission_id) AS BIGINT) AS admissions,
           CAST(count(DISTINCT admission_id) FILTER (WHERE discharge_date IS NULL) AS BIGINT) AS open_admissions,
           max(admission_date) AS last_admission_date
    FROM admissions GROUP BY patient_id
), apt AS (
    SELECT patient_id,
           CAST(count(DISTINCT appointment_id) AS BIGINT) AS appointments,
           CAST(count(DISTINCT appointment_id) FILTER (WHERE waiting_days > 126) AS BIGINT) AS long_waits
    FROM appointments GROUP BY patient_id
)
SELECT p.patient_id, p.nhs_number,
       coalesce(a.admissions, 0) AS admissions,
       coalesce(a.open_admissions, 0) AS open_admissions,
       a.last_admission_date,
       coalesce(t.appointments, 0) AS appointments,
       coalesce(t.long_waits, 0) AS long_waits
FROM patients p
LEFT JOIN adm a ON p.patient_id = a.patient_id
LEFT JOIN apt t ON p.patient_id = t.patient_id

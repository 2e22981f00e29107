WITH ordered AS (
  SELECT *, coalesce(discharge_date, DATE '9999-12-31') AS until,
         row_number() OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id, discharge_date NULLS LAST, department_id,
                            admission_type, diagnosis_code) AS pos
  FROM (SELECT DISTINCT * FROM admissions)),
reach AS (
  SELECT *, max(until) OVER (PARTITION BY patient_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM ordered),
placed AS (
  SELECT *, sum(CASE WHEN before IS NULL OR admission_date > before THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY pos) AS spell
  FROM reach),
starts AS (
  SELECT *, min(admission_date) OVER (PARTITION BY patient_id, spell) AS spell_start FROM placed),
emergencies AS (
  SELECT patient_id, spell, any_value(spell_start) AS spell_start, max(until) AS spell_end
  FROM starts GROUP BY patient_id, spell
  HAVING bool_or(admission_date = spell_start AND admission_type = 'Emergency')),
returns AS (
  SELECT *, lead(spell_start) OVER (PARTITION BY patient_id ORDER BY spell) AS next_stay_start FROM emergencies),
missed AS (SELECT DISTINCT patient_id, appointment_id, appointment_date FROM appointments WHERE status = 'DNA')
SELECT r.patient_id, r.spell_start AS first_stay_start, r.spell_end AS first_stay_end,
       list_sort(list(m.appointment_date))[1] AS first_missed_date, list_sort(list(m.appointment_date))[2] AS second_missed_date,
       r.next_stay_start
FROM returns r JOIN missed m ON m.patient_id = r.patient_id AND m.appointment_date > r.spell_end AND m.appointment_date < r.next_stay_start
WHERE r.spell_end < DATE '9999-12-31'
GROUP BY r.patient_id, r.spell, r.spell_start, r.spell_end, r.next_stay_start
HAVING count(*) >= 2

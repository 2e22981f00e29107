-- Null count of every column of every source table, with the column's position.
SELECT * FROM (VALUES
  ('departments', 1, 'department_id', (SELECT count(*) FILTER (WHERE department_id IS NULL) FROM departments)),
  ('departments', 2, 'hospital_site', (SELECT count(*) FILTER (WHERE hospital_site IS NULL) FROM departments)),
  ('departments', 3, 'department_name', (SELECT count(*) FILTER (WHERE department_name IS NULL) FROM departments)),
  ('departments', 4, 'specialty', (SELECT count(*) FILTER (WHERE specialty IS NULL) FROM departments)),
  ('patients', 1, 'patient_id', (SELECT count(*) FILTER (WHERE patient_id IS NULL) FROM patients)),
  ('patients', 2, 'nhs_number', (SELECT count(*) FILTER (WHERE nhs_number IS NULL) FROM patients)),
  ('patients', 3, 'gender', (SELECT count(*) FILTER (WHERE gender IS NULL) FROM patients)),
  ('patients', 4, 'date_of_birth', (SELECT count(*) FILTER (WHERE date_of_birth IS NULL) FROM patients)),
  ('patients', 5, 'postcode', (SELECT count(*) FILTER (WHERE postcode IS NULL) FROM patients)),
  ('admissions', 1, 'admission_id', (SELECT count(*) FILTER (WHERE admission_id IS NULL) FROM admissions)),
  ('admissions', 2, 'patient_id', (SELECT count(*) FILTER (WHERE patient_id IS NULL) FROM admissions)),
  ('admissions', 3, 'department_id', (SELECT count(*) FILTER (WHERE department_id IS NULL) FROM admissions)),
  ('admissions', 4, 'admission_date', (SELECT count(*) FILTER (WHERE admission_date IS NULL) FROM admissions)),
  ('admissions', 5, 'discharge_date', (SELECT count(*) FILTER (WHERE discharge_date IS NULL) FROM admissions)),
  ('admissions', 6, 'admission_type', (SELECT count(*) FILTER (WHERE admission_type IS NULL) FROM admissions)),
  ('admissions', 7, 'diagnosis_code', (SELECT count(*) FILTER (WHERE diagnosis_code IS NULL) FROM admissions)),
  ('appointments', 1, 'appointment_id', (SELECT count(*) FILTER (WHERE appointment_id IS NULL) FROM appointments)),
  ('appointments', 2, 'patient_id', (SELECT count(*) FILTER (WHERE patient_id IS NULL) FROM appointments)),
  ('appointments', 3, 'department_id', (SELECT count(*) FILTER (WHERE department_id IS NULL) FROM appointments)),
  ('appointments', 4, 'appointment_date', (SELECT count(*) FILTER (WHERE appointment_date IS NULL) FROM appointments)),
  ('appointments', 5, 'status', (SELECT count(*) FILTER (WHERE status IS NULL) FROM appointments)),
  ('appointments', 6, 'waiting_days', (SELECT count(*) FILTER (WHERE waiting_days IS NULL) FROM appointments))
) t(table_name, ordinal, column_name, null_count)

-- Rows with a null in a required column: one row per row and column.
SELECT 'departments' AS table_name, department_id AS key_value, c AS column_name
FROM departments, (VALUES ('department_id'), ('hospital_site'), ('department_name'), ('specialty')) v(c)
WHERE (c = 'department_id' AND department_id IS NULL) OR (c = 'hospital_site' AND hospital_site IS NULL)
   OR (c = 'department_name' AND department_name IS NULL) OR (c = 'specialty' AND specialty IS NULL)
UNION ALL
SELECT 'patients', patient_id, c
FROM patients, (VALUES ('patient_id'), ('nhs_number'), ('gender'), ('date_of_birth')) v(c)
WHERE (c = 'patient_id' AND patient_id IS NULL) OR (c = 'nhs_number' AND nhs_number IS NULL)
   OR (c = 'gender' AND gender IS NULL) OR (c = 'date_of_birth' AND date_of_birth IS NULL)
UNION ALL
SELECT 'admissions', admission_id, c
FROM admissions, (VALUES ('admission_id'), ('patient_id'), ('department_id'), ('admission_date'),
                         ('admission_type'), ('diagnosis_code')) v(c)
WHERE (c = 'admission_id' AND admission_id IS NULL) OR (c = 'patient_id' AND patient_id IS NULL)
   OR (c = 'department_id' AND department_id IS NULL) OR (c = 'admission_date' AND admission_date IS NULL)
   OR (c = 'admission_type' AND admission_type IS NULL) OR (c = 'diagnosis_code' AND diagnosis_code IS NULL)
UNION ALL
SELECT 'appointments', appointment_id, c
FROM appointments, (VALUES ('appointment_id'), ('patient_id'), ('department_id'), ('appointment_date'),
                           ('status'), ('waiting_days')) v(c)
WHERE (c = 'appointment_id' AND appointment_id IS NULL) OR (c = 'patient_id' AND patient_id IS NULL)
   OR (c = 'department_id' AND department_id IS NULL) OR (c = 'appointment_date' AND appointment_date IS NULL)
   OR (c = 'status' AND status IS NULL) OR (c = 'waiting_days' AND waiting_days IS NULL)

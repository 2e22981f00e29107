-- Text values longer than their declared column length, in characters.
SELECT 'departments' AS table_name, department_id AS key_value, 'hospital_site' AS column_name,
       CAST(length(hospital_site) AS INT) AS value_length FROM departments WHERE length(hospital_site) > 100
UNION ALL SELECT 'departments', department_id, 'department_name', CAST(length(department_name) AS INT) FROM departments WHERE length(department_name) > 100
UNION ALL SELECT 'departments', department_id, 'specialty', CAST(length(specialty) AS INT) FROM departments WHERE length(specialty) > 100
UNION ALL SELECT 'patients', patient_id, 'nhs_number', CAST(length(nhs_number) AS INT) FROM patients WHERE length(nhs_number) > 20
UNION ALL SELECT 'patients', patient_id, 'gender', CAST(length(gender) AS INT) FROM patients WHERE length(gender) > 20
UNION ALL SELECT 'patients', patient_id, 'postcode', CAST(length(postcode) AS INT) FROM patients WHERE length(postcode) > 20
UNION ALL SELECT 'admissions', admission_id, 'admission_type', CAST(length(admission_type) AS INT) FROM admissions WHERE length(admission_type) > 50
UNION ALL SELECT 'admissions', admission_id, 'diagnosis_code', CAST(length(diagnosis_code) AS INT) FROM admissions WHERE length(diagnosis_code) > 20
UNION ALL SELECT 'appointments', appointment_id, 'status', CAST(length(status) AS INT) FROM appointments WHERE length(status) > 50

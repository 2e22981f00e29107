-- The admissions extract typed back: the admissions rows, empty text as null.
SELECT admission_id, patient_id, department_id, admission_date, discharge_date,
       nullif(admission_type, '') AS admission_type, nullif(diagnosis_code, '') AS diagnosis_code
FROM admissions

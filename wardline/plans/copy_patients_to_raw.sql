SELECT patient_id, nullif(nhs_number, '') AS nhs_number, nullif(gender, '') AS gender, date_of_birth, nullif(postcode, '') AS postcode
FROM patients

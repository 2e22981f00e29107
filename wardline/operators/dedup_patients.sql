-- One patient record per exact national number: the lowest patient id.
SELECT patient_id, nhs_number, gender, date_of_birth, postcode
FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients)
WHERE rn = 1

-- Deduplicated patients with the operational age as of the extract day.
SELECT patient_id, nhs_number, gender, date_of_birth, postcode,
       CAST(trunc((DATE '2025-03-31' - date_of_birth) / 365.25) AS INT) AS age
FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY patient_id) AS rn FROM patients)
WHERE rn = 1

-- National numbers held by more than one patient record.
SELECT nhs_number, CAST(count(*) AS BIGINT) AS record_count,
       list_sort(list(patient_id)) AS patient_ids, min(patient_id) AS kept_patient_id
FROM patients
GROUP BY nhs_number
HAVING count(*) > 1

-- Every change as a numbered version of its admission with the span in which it held.
WITH dedup AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
                   FROM admission_changes) WHERE rn = 1
)
SELECT admission_id,
       CAST(row_number() OVER w AS INT) AS version,
       op,
       changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(changed_at) OVER w IS NULL AS is_current,
       patient_id, department_id, admission_date, discharge_date, admission_type, diagnosis_code
FROM dedup
WINDOW w AS (PARTITION BY admission_id ORDER BY changed_at, change_id)

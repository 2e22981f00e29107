-- Admission ids whose distinct rows differ between the snapshot and the snapshot with changes applied.
WITH dedup AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
                   FROM admission_changes) WHERE rn = 1
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY changed_at DESC, change_id DESC) AS rn2
                   FROM dedup) WHERE rn2 = 1
), before AS (
    SELECT DISTINCT * FROM admissions
), after AS (
    SELECT DISTINCT admission_id, patient_id, department_id, admission_date, discharge_date, admission_type, diagnosis_code
    FROM admissions WHERE admission_id NOT IN (SELECT admission_id FROM latest)
    UNION
    SELECT admission_id, patient_id, department_id, admission_date, discharge_date, admission_type, diagnosis_code
    FROM latest WHERE op <> 'DELETE'
), diff AS (
    SELECT admission_id FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
    UNION
    SELECT admission_id FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
)
SELECT admission_id,
       CASE WHEN admission_id NOT IN (SELECT admission_id FROM before) THEN 'inserted'
            WHEN admission_id NOT IN (SELECT admission_id FROM after) THEN 'deleted'
            ELSE 'updated' END AS change_type
FROM diff

-- Each patient's overlapping or back-to-back admissions merged into continuous spells.
WITH rows AS (SELECT DISTINCT * FROM admissions),
ordered AS (
    SELECT *,
           max(coalesce(discharge_date, DATE '9999-12-31')) OVER (
               PARTITION BY patient_id
               ORDER BY admission_date, admission_id, discharge_date NULLS LAST, department_id,
                        admission_type, diagnosis_code
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_end_before,
           row_number() OVER (
               PARTITION BY patient_id
               ORDER BY admission_date, admission_id, discharge_date NULLS LAST, department_id,
                        admission_type, diagnosis_code) AS pos
    FROM rows
), flagged AS (
    SELECT *, CASE WHEN max_end_before IS NULL OR admission_date > max_end_before THEN 1 ELSE 0 END AS is_start
    FROM ordered
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY patient_id ORDER BY pos) AS spell_no FROM flagged
)
SELECT patient_id,
       arg_min(admission_date, pos) AS spell_start,
       CASE WHEN bool_or(discharge_date IS NULL) THEN NULL ELSE max(discharge_date) END AS spell_end,
       CAST(count(DISTINCT admission_id) AS BIGINT) AS admissions,
       arg_min(admission_id, pos) AS first_admission_id
FROM numbered
GROUP BY patient_id, spell_no

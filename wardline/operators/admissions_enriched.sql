-- Every admission with its department's site, name and specialty; unknown departments give nulls.
SELECT a.*, d.hospital_site, d.department_name, d.specialty
FROM admissions a
LEFT JOIN departments d ON a.department_id = d.department_id

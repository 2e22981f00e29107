-- Every appointment with its department's site, name and specialty; unknown departments give nulls.
SELECT ap.*, d.hospital_site, d.department_name, d.specialty
FROM appointments ap
LEFT JOIN departments d ON ap.department_id = d.department_id

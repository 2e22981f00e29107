-- Site and name pairs shared by more than one department id.
SELECT hospital_site, department_name, list_sort(list(department_id)) AS department_ids
FROM departments
GROUP BY hospital_site, department_name
HAVING count(*) > 1

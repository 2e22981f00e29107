-- Every admission row with its length of stay in days.
SELECT *, CAST(discharge_date - admission_date AS INT) AS length_of_stay_days FROM admissions

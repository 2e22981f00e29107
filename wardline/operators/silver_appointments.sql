-- Every appointment row with a flag for waits over 18 weeks (a null wait is not one).
SELECT *, coalesce(waiting_days > 126, false) AS over_18_weeks FROM appointments

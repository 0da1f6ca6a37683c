d AS (SELECT employee_id, work_date FROM emp_days)
SELECT d.employee_id, d.work_date, s.status_id, NOT coalesce(s.suspends_tracking, false) AS tracked
FROM d LEFT JOIN status_day s USING (employee_id, work_date)

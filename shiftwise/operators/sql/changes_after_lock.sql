arrived AS (
  SELECT DISTINCT ON (punch_id) punch_id, upper(trim(p.employee_id)) AS employee_id, CAST(ts AS DATE) AS work_date,
         min(received_at) OVER (PARTITION BY punch_id) AS changed
  FROM punches p
  WHERE upper(trim(p.employee_id)) IN (SELECT employee_id FROM employees)
    AND coalesce(p.device_id, '') NOT IN (SELECT device_id FROM devices WHERE is_meal)
),
changes AS (
  SELECT employee_id, work_date, changed, 'punch' AS what FROM arrived
  UNION ALL SELECT employee_id, work_date, entered_at, 'leave' FROM (SELECT DISTINCT * FROM leave_records)
  UNION ALL SELECT employee_id, work_date, updated_at, 'roster' FROM rosters
  UNION ALL SELECT employee_id, work_date, updated_at, 'attendance' FROM attendance
)
SELECT employee_id, work_date, locked_at, count(*) FILTER (what = 'punch') AS late_punches, count(*) FILTER (what = 'leave') AS late_leave,
       bool_or(what = 'roster') AS roster_changed, bool_or(what = 'attendance') AS attendance_changed, max(changed) AS last_change_at
FROM changes JOIN locks USING (employee_id, work_date) WHERE changed > locked_at
GROUP BY 1, 2, 3

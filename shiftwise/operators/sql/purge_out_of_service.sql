untracked AS (
  SELECT employee_id, work_date FROM (
    SELECT employee_id, work_date, suspends_tracking,
           row_number() OVER (PARTITION BY employee_id, work_date ORDER BY vf DESC, sid DESC) AS rn
    FROM (SELECT l.employee_id, l.work_date, s.suspends_tracking, s.valid_from AS vf, s.status_id AS sid
          FROM (SELECT DISTINCT employee_id, work_date FROM leave_records) l
          JOIN status_history s ON s.employee_id = l.employee_id AND s.valid_from <= l.work_date
           AND (s.valid_to IS NULL OR s.valid_to >= l.work_date))
  ) WHERE rn = 1 AND suspends_tracking
)
SELECT l.employee_id, l.work_date, l.leave_code, l.leave_part, l.hours, l.category, l.paid_rate,
       l.is_generated, l.entered_at, l.note
FROM leave_records l JOIN employees e ON e.employee_id = l.employee_id
WHERE l.work_date >= e.hire_date AND (e.terminate_date IS NULL OR l.work_date < e.terminate_date)
  AND NOT EXISTS (SELECT 1 FROM untracked u WHERE u.employee_id = l.employee_id AND u.work_date = l.work_date)

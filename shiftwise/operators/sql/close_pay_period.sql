todo AS (
  SELECT DISTINCT q.employee_id, q.work_date
  FROM (SELECT employee_id, work_date FROM pending UNION SELECT employee_id, work_date - 1 FROM pending) q
  JOIN employees e ON e.employee_id = q.employee_id AND q.work_date >= e.hire_date
),
marks AS (
  SELECT employee_id, work_date, bool_or((in_ts IS NULL) <> (out_ts IS NULL)) AS half, bool_or(in_ts IS NOT NULL OR out_ts IS NOT NULL) AS present,
         bool_or(coalesce(manual_edit, 0) = 3) AS by_hand
  FROM attendance GROUP BY 1, 2
),
d AS (
  SELECT t.employee_id, t.work_date, e.department_id, t.day_type = 0 AS work, f.exempt AND (e.terminate_date IS NULL OR e.terminate_date > DATE '2025-03-01') AS exempt,
         (t.employee_id, t.work_date) IN (SELECT (employee_id, work_date) FROM todo) AS queued,
         coalesce(m.half, false) AS half, coalesce(m.present, false) AS present, coalesce(m.by_hand, false) AS by_hand,
         (t.employee_id, t.work_date) IN (SELECT (employee_id, work_date) FROM leave_records) AS on_leave,
         (t.employee_id, t.work_date) IN (SELECT (employee_id, work_date) FROM leave_records WHERE leave_part = 3) AS full_leave,
         NOT coalesce(s.suspends_tracking, false) AS tracked
  FROM day_types t JOIN employees e USING (employee_id) JOIN org_flags f USING (employee_id)
  LEFT JOIN marks m USING (employee_id, work_date) LEFT JOIN status_day s USING (employee_id, work_date)
  WHERE (e.terminate_date IS NULL OR t.work_date < e.terminate_date)
    AND (t.employee_id, t.work_date) NOT IN (SELECT (employee_id, work_date) FROM locks)
),
r AS (
  SELECT employee_id, work_date, department_id, queued, half AND NOT exempt AS one_sided,
         work AND tracked AND NOT on_leave AND NOT present AND NOT by_hand AND NOT exempt AS absent, work AND full_leave AND present AS leave_conflict
  FROM d
)
SELECT * FROM r WHERE queued OR one_sided OR absent OR leave_conflict

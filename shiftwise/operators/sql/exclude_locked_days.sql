work_set AS (
  SELECT DISTINCT x.employee_id, x.work_date FROM (
    SELECT employee_id, work_date FROM pending
    UNION ALL SELECT employee_id, CAST(work_date - 1 AS DATE) FROM pending) x
  JOIN employees e ON e.employee_id = x.employee_id
  WHERE x.work_date >= e.hire_date
)
SELECT employee_id, work_date FROM work_set w
WHERE NOT EXISTS (SELECT 1 FROM locks l WHERE l.employee_id = w.employee_id AND l.work_date = w.work_date)

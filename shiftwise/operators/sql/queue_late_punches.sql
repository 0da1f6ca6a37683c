arrived AS (
  SELECT DISTINCT ON (punch_id) punch_id, upper(trim(p.employee_id)) AS employee_id, CAST(ts AS DATE) AS work_date,
         min(received_at) OVER (PARTITION BY punch_id) AS received_at
  FROM punches p
  WHERE upper(trim(p.employee_id)) IN (SELECT employee_id FROM employees)
    AND coalesce(p.device_id, '') NOT IN (SELECT device_id FROM devices WHERE is_meal)
),
written AS (SELECT employee_id, work_date, max(updated_at) AS at FROM attendance GROUP BY 1, 2)
SELECT a.employee_id, a.work_date, count(*) AS late_punches, max(a.received_at) AS queued_at,
       bool_or(w.at IS NOT NULL) AS stored
FROM arrived a LEFT JOIN written w USING (employee_id, work_date) JOIN employees e USING (employee_id)
WHERE (w.at IS NULL OR a.received_at > w.at) AND NOT coalesce(a.work_date < e.hire_date, false)
  AND (a.employee_id, a.work_date) NOT IN (SELECT (employee_id, work_date) FROM locks)
  AND (a.employee_id, a.work_date) NOT IN (SELECT (employee_id, work_date) FROM pending)
GROUP BY 1, 2

wd AS (
  SELECT d.employee_id, d.work_date, e.department_id FROM day_types d
  JOIN employees e USING (employee_id)
  LEFT JOIN status_day s USING (employee_id, work_date)
  WHERE d.day_type = 0 AND NOT coalesce(s.suspends_tracking, false)
    AND (e.terminate_date IS NULL OR d.work_date < e.terminate_date)
),
flags AS (
  SELECT wd.*, NOT EXISTS (SELECT 1 FROM clean_punches c WHERE c.employee_id = wd.employee_id
                           AND CAST(c.ts AS DATE) = wd.work_date)
               AND NOT EXISTS (SELECT 1 FROM leave_records l WHERE l.employee_id = wd.employee_id
                               AND l.work_date = wd.work_date) AS absent
  FROM wd
)
SELECT department_id, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS workdays,
       count(*) FILTER (WHERE absent) AS absent_days,
       CAST(count(*) FILTER (WHERE absent) AS DOUBLE) / count(*) AS rate
FROM flags GROUP BY 1, 2

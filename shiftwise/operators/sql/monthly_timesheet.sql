a AS (SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
             count(worked_hours) AS days_worked, sum(worked_hours) AS worked_hours
      FROM published GROUP BY 1, 2),
b AS (SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
             sum(late_min) AS late_min, sum(early_min) AS early_min FROM late_detail GROUP BY 1, 2),
c AS (SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(hours) AS ot
      FROM pieces GROUP BY 1, 2),
k AS (SELECT employee_id, month FROM a UNION SELECT employee_id, month FROM b
      UNION SELECT employee_id, month FROM c)
SELECT k.employee_id, k.month, CAST(coalesce(a.days_worked, 0) AS BIGINT) AS days_worked,
       CAST(coalesce(a.worked_hours, 0) AS DOUBLE) AS worked_hours,
       CAST(coalesce(b.late_min, 0) AS BIGINT) AS late_min, CAST(coalesce(b.early_min, 0) AS BIGINT) AS early_min,
       CAST(coalesce(c.ot, 0) AS DOUBLE) AS overtime_hours
FROM k LEFT JOIN a USING (employee_id, month) LEFT JOIN b USING (employee_id, month)
LEFT JOIN c USING (employee_id, month)

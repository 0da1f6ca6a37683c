t AS (SELECT l.employee_id, e.department_id, CAST(sum(l.late_min) AS BIGINT) AS late_min
      FROM late_detail l JOIN employees e USING (employee_id) GROUP BY 1, 2 HAVING sum(l.late_min) > 0)
SELECT department_id, CAST(rank AS INTEGER) AS rank, employee_id, late_min FROM (
  SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY late_min DESC, employee_id) AS rank FROM t)
WHERE rank <= 10

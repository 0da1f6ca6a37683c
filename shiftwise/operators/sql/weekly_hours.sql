a AS (SELECT employee_id, CAST(work_date - CAST(dayofweek(work_date) AS INTEGER) AS DATE) AS week_start,
             sum(worked_hours) AS w FROM published WHERE worked_hours IS NOT NULL GROUP BY 1, 2),
c AS (SELECT employee_id, CAST(work_date - CAST(dayofweek(work_date) AS INTEGER) AS DATE) AS week_start,
             sum(hours) AS o FROM pieces GROUP BY 1, 2),
k AS (SELECT employee_id, week_start FROM a UNION SELECT employee_id, week_start FROM c)
SELECT k.employee_id, k.week_start, CAST(coalesce(a.w, 0) AS DOUBLE) AS worked_hours,
       CAST(coalesce(c.o, 0) AS DOUBLE) AS overtime_hours, coalesce(a.w, 0) + coalesce(c.o, 0) > 48 AS over_limit
FROM k LEFT JOIN a USING (employee_id, week_start) LEFT JOIN c USING (employee_id, week_start)

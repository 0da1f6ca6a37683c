c AS (
  SELECT r.employee_id, CAST(r.work_date - CAST(dayofweek(r.work_date) AS INTEGER) AS DATE) AS week_start,
         upper(trim(s.shift_code)) AS shift_code, count(*) AS days
  FROM roster1 r JOIN shifts s ON s.shift_id = r.shift_id GROUP BY 1, 2, 3
)
SELECT employee_id, week_start, shift_code, days FROM (
  SELECT *, max(days) OVER (PARTITION BY employee_id, week_start) AS top FROM c) WHERE days = top

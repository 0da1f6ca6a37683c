lv AS (
  SELECT employee_id, work_date, sum(coalesce(hours, 0) * 60) AS all_min,
         sum(CASE WHEN paid_rate > 0 THEN coalesce(hours, 0) * 60 ELSE 0 END) AS paid_min
  FROM (SELECT DISTINCT * FROM leave_records) WHERE category = 1 GROUP BY 1, 2
),
d AS (
  SELECT w.*, s.paid_hours * 60 AS paid, coalesce(lv.all_min, 0) AS off,
         CASE WHEN w.std - coalesce(lv.paid_min, 0) > 0 THEN w.std - coalesce(lv.paid_min, 0) ELSE 480 END AS due
  FROM worked w JOIN shifts s USING (shift_id) LEFT JOIN lv USING (employee_id, work_date)
)
SELECT employee_id, work_date, CAST(trunc(due) AS INTEGER) AS due_min,
       CAST(trunc(CASE WHEN worked IS NULL THEN NULL
                       WHEN worked > 0 AND due <> paid THEN least(worked, due) * (paid - off) / due
                       ELSE least(worked, due) END) AS INTEGER) AS paid_min
FROM d

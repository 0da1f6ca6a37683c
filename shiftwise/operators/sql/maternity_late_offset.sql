d AS (SELECT l.* FROM late_detail l JOIN maternity_w m ON m.employee_id = l.employee_id
      AND l.work_date BETWEEN m.window_start AND m.window_end)
SELECT employee_id, work_date,
       CAST(CASE WHEN late_min >= 20 OR early_min <= 30 THEN greatest(0, late_min - 60) ELSE late_min END AS INTEGER) AS late_min,
       CAST(CASE WHEN late_min >= 20 OR early_min <= 30 THEN greatest(0, early_min - greatest(0, 60 - late_min))
                 ELSE early_min END AS INTEGER) AS early_min
FROM d

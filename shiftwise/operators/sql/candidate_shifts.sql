days AS (SELECT DISTINCT employee_id, CAST(ts AS DATE) AS work_date FROM clean_punches)
SELECT d.employee_id, d.work_date, s.shift_code, s.is_office, 0 AS score
FROM days d, norm_shifts s

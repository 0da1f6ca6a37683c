planned AS (SELECT employee_id, work_date FROM roster1 WHERE day_type IS NULL OR day_type = 0),
punched AS (SELECT DISTINCT employee_id, CAST(ts AS DATE) AS work_date FROM clean_punches),
k AS (SELECT * FROM planned UNION SELECT * FROM punched)
SELECT k.employee_id, k.work_date,
       EXISTS (SELECT 1 FROM planned p WHERE p.employee_id = k.employee_id AND p.work_date = k.work_date) AS planned,
       EXISTS (SELECT 1 FROM punched p WHERE p.employee_id = k.employee_id AND p.work_date = k.work_date) AS punched,
       r.shift_id
FROM k LEFT JOIN roster1 r ON r.employee_id = k.employee_id AND r.work_date = k.work_date

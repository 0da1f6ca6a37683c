result AS (SELECT * FROM day_types)
SELECT employee_id, work_date, day_type FROM result

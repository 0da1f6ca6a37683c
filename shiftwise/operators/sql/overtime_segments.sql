result AS (SELECT * FROM segments)
SELECT employee_id, work_date, day_type, category, from_min, to_min FROM result

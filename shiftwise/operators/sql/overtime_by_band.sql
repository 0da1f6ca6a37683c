result AS (SELECT * FROM pieces)
SELECT employee_id, work_date, category, kind, range_no, from_min, to_min, hours FROM result

result AS (SELECT * FROM late_detail)
SELECT employee_id, work_date, late_min, early_min FROM result

result AS (SELECT * FROM published)
SELECT employee_id, work_date, CAST(worked_hours AS DOUBLE) AS worked_hours, is_night, is_free FROM result

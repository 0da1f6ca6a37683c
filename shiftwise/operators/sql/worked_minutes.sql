result AS (SELECT * FROM worked)
SELECT employee_id, work_date, CAST(worked AS INTEGER) AS worked, CAST(std AS INTEGER) AS std FROM result

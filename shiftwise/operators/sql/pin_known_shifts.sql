result AS (SELECT * FROM pinned)
SELECT employee_id, work_date, shift_id, shift_code, date_status, frozen FROM result

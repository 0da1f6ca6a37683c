result AS (SELECT * FROM filo)
SELECT employee_id, work_date, shift_id, CAST(period AS INTEGER) AS period, in_ts, out_ts FROM result

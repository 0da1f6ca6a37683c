result AS (SELECT * FROM maternity_w)
SELECT employee_id, status_id, window_start, window_end FROM result

result AS (SELECT * FROM debounced)
SELECT employee_id, ts, direction FROM result

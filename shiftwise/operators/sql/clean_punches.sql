result AS (SELECT * FROM clean_punches)
SELECT employee_id, ts, direction, device_id, forced, in_eligible, out_eligible FROM result

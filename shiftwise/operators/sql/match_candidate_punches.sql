result AS (SELECT * FROM match_candidates)
SELECT employee_id, work_date, shift_code, is_office, in_ts, out_ts FROM result

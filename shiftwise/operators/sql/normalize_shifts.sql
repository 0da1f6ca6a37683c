result AS (SELECT * FROM norm_shifts)
SELECT shift_code, is_office, CAST(ws AS INTEGER) AS ws, CAST(we AS INTEGER) AS we,
       CAST(bs AS INTEGER) AS bs, CAST(be AS INTEGER) AS be, std_min, is_night FROM result

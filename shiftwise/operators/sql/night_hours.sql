f AS (SELECT * FROM filo_min WHERE in_ts IS NOT NULL AND out_ts IS NOT NULL AND end_min <= start_min),
parts AS (
  SELECT f.*, w.lo_w, w.hi_w, greatest(in_min, w.lo_w) AS lo, least(out_min, w.hi_w) AS hi
  FROM f, (VALUES (0, 360), (1320, 1800)) w(lo_w, hi_w)
),
p2 AS (
  SELECT *, greatest(hi - lo, 0) AS part,
         CASE WHEN break_start_min IS NOT NULL AND break_end_min IS NOT NULL
                   AND NOT (lo > bs AND hi <= be) AND hi - lo > 0
              THEN greatest(least(hi, be) - greatest(lo, bs), 0) ELSE 0 END AS brk
  FROM parts
),
tot AS (
  SELECT employee_id, work_date, shift_id, sum(floor(greatest(part - brk, 0) / 30) * 30) / 60.0 AS h
  FROM p2 GROUP BY 1, 2, 3
)
SELECT employee_id, work_date, shift_id, 1 AS night_kind,
       CAST(CASE WHEN h BETWEEN 6.5 AND 8.0 THEN 8.0 ELSE h END AS DOUBLE) AS hours
FROM tot WHERE h > 0

nh AS (
  SELECT employee_id, work_date, shift_id,
         CAST(CASE WHEN h BETWEEN 6.5 AND 8.0 THEN 8.0 ELSE h END AS DOUBLE) AS hours
  FROM (
    SELECT employee_id, work_date, shift_id, sum(floor(greatest(part - brk, 0) / 30) * 30) / 60.0 AS h
    FROM (
      SELECT *, greatest(hi - lo, 0) AS part,
             CASE WHEN break_start_min IS NOT NULL AND break_end_min IS NOT NULL
                       AND NOT (lo > bs AND hi <= be) AND hi - lo > 0
                  THEN greatest(least(hi, be) - greatest(lo, bs), 0) ELSE 0 END AS brk
      FROM (SELECT f.*, greatest(in_min, w.lo_w) AS lo, least(out_min, w.hi_w) AS hi
            FROM filo_min f, (VALUES (0, 360), (1320, 1800)) w(lo_w, hi_w)
            WHERE in_ts IS NOT NULL AND out_ts IS NOT NULL AND end_min <= start_min)
    ) GROUP BY 1, 2, 3
  ) WHERE h > 0
)
SELECT n.employee_id, n.work_date, 6 AS category, 11 AS kind, n.hours * 0.3 / 1.5 AS hours,
       n.hours > 4 AS approved
FROM nh n JOIN shifts s ON s.shift_id = n.shift_id
WHERE upper(trim(s.shift_code)) IN ('NIGHT', 'GUARD')

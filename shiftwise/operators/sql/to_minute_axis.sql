base AS (
  SELECT employee_id, ts, CAST(ts AS DATE) AS work_date,
         CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS in_min,
         CAST(hour(ts) * 60 + minute(ts) + CASE WHEN second(ts) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS out_min
  FROM clean_punches
)
SELECT employee_id, ts, work_date, in_min, out_min FROM base
UNION ALL
SELECT employee_id, ts, CAST(work_date - 1 AS DATE), in_min + 1440, out_min + 1440 FROM base
WHERE in_min < 360

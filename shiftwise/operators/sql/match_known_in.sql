j AS (
  SELECT k.employee_id, k.work_date, k.ws_ts, d.ts,
         date_diff('minute', k.ws_ts, d.ts) AS dm
  FROM known k LEFT JOIN debounced d ON d.employee_id = k.employee_id
   AND d.ts BETWEEN k.ws_ts - INTERVAL 1 DAY AND k.ws_ts + INTERVAL 1 DAY
),
t AS (
  SELECT employee_id, work_date,
         min(CASE WHEN abs(dm) <= 60 THEN ts END) AS t1,
         max(CASE WHEN -dm BETWEEN 1 AND 330 THEN ts END) AS t2,
         min(CASE WHEN dm BETWEEN 0 AND 330 THEN ts END) AS t3
  FROM j GROUP BY 1, 2
)
SELECT employee_id, work_date, coalesce(t1, t2, t3) AS in_ts,
       CAST(CASE WHEN t1 IS NOT NULL THEN 1 WHEN t2 IS NOT NULL THEN 2 WHEN t3 IS NOT NULL THEN 3 END AS INTEGER) AS tier
FROM t

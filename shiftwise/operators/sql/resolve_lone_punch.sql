todo AS (
  SELECT DISTINCT q.employee_id, q.work_date
  FROM (SELECT employee_id, work_date FROM pending UNION SELECT employee_id, work_date - 1 FROM pending) q
  JOIN employees e ON e.employee_id = q.employee_id AND q.work_date >= e.hire_date
  WHERE (q.employee_id, q.work_date) NOT IN (SELECT (employee_id, work_date) FROM locks)
),
settled AS (
  SELECT a.employee_id, a.work_date, min(in_ts) AS i, max(out_ts) AS o FROM attendance a
  GROUP BY 1, 2 HAVING bool_or(coalesce(manual_edit = 3, false)) OR (a.employee_id, a.work_date) NOT IN (SELECT (employee_id, work_date) FROM todo)
),
b AS (
  SELECT k.employee_id, k.work_date, k.ws, k.we, k.ws_ts,
         coalesce(y.o, ky.we_ts, k.ws_ts - INTERVAL 10 HOUR) AS lo, coalesce(t.i, kt.ws_ts, k.we_ts + INTERVAL 16 HOUR) AS hi,
         EXISTS (SELECT 1 FROM rosters r WHERE r.employee_id = k.employee_id AND r.work_date = k.work_date - 1 AND r.date_status = 3) AS frozen
  FROM known k
  LEFT JOIN settled y ON y.employee_id = k.employee_id AND y.work_date = k.work_date - 1
  LEFT JOIN settled t ON t.employee_id = k.employee_id AND t.work_date = k.work_date + 1
  LEFT JOIN known ky ON ky.employee_id = k.employee_id AND ky.work_date = k.work_date - 1
  LEFT JOIN known kt ON kt.employee_id = k.employee_id AND kt.work_date = k.work_date + 1
),
lone AS (
  SELECT b.employee_id, b.work_date, any_value(p.ts) AS punch_ts, any_value(ws) AS ws, any_value(we) AS we, any_value(lo) AS lo,
         any_value(frozen) AS frozen
  FROM b JOIN debounced p ON p.employee_id = b.employee_id AND p.ts > lo AND p.ts < hi
    AND p.ts BETWEEN ws_ts - INTERVAL 5 HOUR AND ws_ts + INTERVAL 18 HOUR
  GROUP BY 1, 2 HAVING count(*) = 1
),
m AS (SELECT *, date_diff('minute', CAST(work_date AS TIMESTAMP), punch_ts) AS mi FROM lone)
SELECT employee_id, work_date, punch_ts,
       CASE WHEN mi - ws < 240 AND (NOT frozen OR date_diff('minute', lo, punch_ts) > 120) THEN punch_ts END AS in_ts,
       CASE WHEN we - mi <= 240 THEN punch_ts END AS out_ts
FROM m

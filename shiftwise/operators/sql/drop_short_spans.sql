ki AS (
  SELECT k.*, coalesce(
    (SELECT min(d.ts) FROM debounced d WHERE d.employee_id = k.employee_id
     AND abs(date_diff('minute', k.ws_ts, d.ts)) <= 60),
    (SELECT max(d.ts) FROM debounced d WHERE d.employee_id = k.employee_id
     AND -date_diff('minute', k.ws_ts, d.ts) BETWEEN 1 AND 330),
    (SELECT min(d.ts) FROM debounced d WHERE d.employee_id = k.employee_id
     AND date_diff('minute', k.ws_ts, d.ts) BETWEEN 0 AND 330)) AS in_ts
  FROM known k
),
ko AS (
  SELECT ki.*, (SELECT max(c.ts) FROM clean_punches c WHERE c.employee_id = ki.employee_id
                AND c.ts > ki.in_ts AND c.ts <= ki.we_ts + INTERVAL 6 HOUR) AS o
  FROM ki
)
SELECT employee_id, work_date, in_ts,
       CASE WHEN date_diff('minute', in_ts, o) < 60 THEN NULL ELSE o END AS out_ts,
       coalesce(date_diff('minute', in_ts, o) < 60, false) AS short
FROM ko

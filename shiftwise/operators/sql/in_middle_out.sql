i AS (
  SELECT k.*, (SELECT min(d.ts) FROM debounced d WHERE d.employee_id = k.employee_id
               AND d.ts BETWEEN k.ws_ts - INTERVAL 5 HOUR AND k.we_ts) AS in_ts
  FROM known k
),
o AS (
  SELECT i.*, (SELECT max(d.ts) FROM debounced d WHERE d.employee_id = i.employee_id
               AND d.ts > i.in_ts AND d.ts <= i.ws_ts + INTERVAL 18 HOUR
               AND date_diff('minute', i.in_ts, d.ts) >= 60) AS out_ts
  FROM i
),
mid AS (
  SELECT o.*,
    coalesce(
      (SELECT min(d.ts) FROM debounced d WHERE d.employee_id = o.employee_id AND d.ts > o.in_ts
       AND d.ts < o.out_ts
       AND d.ts BETWEEN CAST(o.work_date AS TIMESTAMP) + sa.break_start_axis * INTERVAL 1 MINUTE
                    AND CAST(o.work_date AS TIMESTAMP) + sa.break_end_axis * INTERVAL 1 MINUTE),
      (SELECT min(d.ts) FROM debounced d WHERE d.employee_id = o.employee_id AND d.ts > o.in_ts
       AND d.ts < o.out_ts)) AS m
  FROM o JOIN (SELECT shift_id,
                      CASE WHEN break_start_min <= start_min THEN break_start_min + 1440 ELSE break_start_min END AS break_start_axis,
                      CASE WHEN break_end_min <= start_min THEN break_end_min + 1440 ELSE break_end_min END AS break_end_axis
               FROM shifts) sa ON sa.shift_id = o.shift_id
)
SELECT employee_id, work_date, in_ts,
       CASE WHEN date_diff('minute', in_ts, m) >= 60 AND date_diff('minute', m, out_ts) >= 60 THEN m END AS middle_ts,
       out_ts
FROM mid

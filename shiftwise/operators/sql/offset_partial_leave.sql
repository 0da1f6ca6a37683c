sided AS (
  SELECT employee_id, work_date,
         coalesce(sum(coalesce(hours, 0)) FILTER (leave_part IN (1, 4) AND upper(trim(leave_code)) <> 'FWC'), 0) * 3600 AS l1,
         coalesce(sum(coalesce(hours, 0)) FILTER (leave_part IN (2, 5) AND upper(trim(leave_code)) <> 'FWC'), 0) * 3600 AS l2
  FROM (SELECT DISTINCT * FROM leave_records) GROUP BY 1, 2
),
p0 AS (
  SELECT f.employee_id, f.work_date, a.ws * 60 AS ws, a.we * 60 AS we, l1, l2, coalesce(g.calculator_grace, 0) AS g,
         CASE WHEN a.break_start_min IS NOT NULL THEN a.bs * 60 END AS bs,
         CASE WHEN a.break_end_min IS NOT NULL THEN a.be * 60 END AS be,
         date_diff('second', CAST(work_date AS TIMESTAMP), in_ts) AS i, date_diff('second', CAST(work_date AS TIMESTAMP), out_ts) AS o
  FROM filo f JOIN shift_axis a USING (shift_id) JOIN day_types d USING (employee_id, work_date)
  JOIN sided USING (employee_id, work_date) LEFT JOIN grace g USING (employee_id)
  WHERE d.day_type = 0 AND in_ts IS NOT NULL AND out_ts IS NOT NULL
),
p1 AS (SELECT * REPLACE (CASE WHEN i BETWEEN bs AND be THEN CASE WHEN l1 > 0 THEN bs ELSE be END ELSE i END AS i,
                         CASE WHEN o BETWEEN bs AND be THEN be ELSE o END AS o) FROM p0),
p2 AS (SELECT * REPLACE (CASE WHEN i > be AND i - l1 < be THEN i - (be - bs) ELSE i END AS i,
                         CASE WHEN o < bs AND o + l2 > bs THEN o + (be - bs) ELSE o END AS o) FROM p1),
p3 AS (SELECT * REPLACE (i - CASE WHEN i - ws >= 1200 THEN l1 ELSE 0 END - CASE WHEN we - o > 1200 THEN 0 ELSE l2 END AS i,
                         o + CASE WHEN i - ws >= 1200 THEN 0 ELSE l1 END + CASE WHEN we - o > 1200 THEN l2 ELSE 0 END AS o) FROM p2),
p4 AS (SELECT * REPLACE (CASE WHEN i BETWEEN bs AND be THEN be ELSE i END AS i,
                         CASE WHEN o BETWEEN bs AND be THEN CASE WHEN l1 > 0 THEN be ELSE bs END ELSE o END AS o) FROM p3),
m AS (SELECT *, ceil(greatest(i - ws, 0) / 60) AS late, ceil(greatest(we - o, 0) / 60) AS early FROM p4)
SELECT employee_id, work_date, CAST(CASE WHEN late <= g THEN 0 ELSE late END AS INTEGER) AS late_min,
       CAST(CASE WHEN early <= g THEN 0 ELSE early END AS INTEGER) AS early_min
FROM m

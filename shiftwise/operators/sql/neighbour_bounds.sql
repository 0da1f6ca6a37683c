todo AS (
  SELECT DISTINCT q.employee_id, q.work_date
  FROM (SELECT employee_id, work_date FROM pending UNION SELECT employee_id, work_date - 1 FROM pending) q
  JOIN employees e ON e.employee_id = q.employee_id AND q.work_date >= e.hire_date
  WHERE NOT EXISTS (SELECT 1 FROM locks l WHERE l.employee_id = q.employee_id AND l.work_date = q.work_date)
),
settled AS (
  SELECT employee_id, work_date, min(in_ts) AS i, max(out_ts) AS o FROM attendance a GROUP BY 1, 2
  HAVING bool_or(coalesce(manual_edit = 3, false)) OR (employee_id, work_date) NOT IN (SELECT (employee_id, work_date) FROM todo)
),
days AS (
  SELECT k.employee_id, k.work_date, k.shift_code, s.is_office, true AS pinned, k.ws_ts, k.we_ts
  FROM known k JOIN shifts s USING (shift_id)
  UNION ALL
  SELECT c.employee_id, c.work_date, n.shift_code, n.is_office, false,
         CAST(c.work_date AS TIMESTAMP) + n.ws * INTERVAL 1 MINUTE, CAST(c.work_date AS TIMESTAMP) + n.we * INTERVAL 1 MINUTE
  FROM mc_days c, norm_shifts n
  WHERE (c.employee_id, c.work_date) NOT IN (SELECT (employee_id, work_date) FROM known)
)
SELECT d.employee_id, d.work_date, d.shift_code, d.is_office, d.pinned,
       coalesce(y.o, CASE WHEN d.pinned THEN ky.we_ts END, d.ws_ts - INTERVAL 10 HOUR) AS lower_ts,
       coalesce(t.i, CASE WHEN d.pinned THEN kt.ws_ts END,
                d.we_ts + CASE WHEN d.pinned THEN INTERVAL 16 HOUR ELSE INTERVAL 12 HOUR END) AS upper_ts,
       EXISTS (SELECT 1 FROM rosters r WHERE r.employee_id = d.employee_id AND r.work_date = d.work_date - 1
               AND r.date_status = 3) AS lower_frozen,
       EXISTS (SELECT 1 FROM rosters r WHERE r.employee_id = d.employee_id AND r.work_date = d.work_date + 1
               AND r.date_status = 3) AS upper_frozen
FROM days d
LEFT JOIN settled y ON y.employee_id = d.employee_id AND y.work_date = d.work_date - 1
LEFT JOIN settled t ON t.employee_id = d.employee_id AND t.work_date = d.work_date + 1
LEFT JOIN known ky ON ky.employee_id = d.employee_id AND ky.work_date = d.work_date - 1
LEFT JOIN known kt ON kt.employee_id = d.employee_id AND kt.work_date = d.work_date + 1

d AS (SELECT * FROM late_detail l
      WHERE NOT EXISTS (SELECT 1 FROM published p WHERE p.employee_id = l.employee_id
                        AND p.work_date = l.work_date AND p.worked_hours = 8.0)),
ev AS (
  SELECT employee_id, work_date, 1 AS kind, ws_ts AS from_ts, in_ts AS to_ts, late_min AS amount FROM d WHERE late_min > 0
  UNION ALL
  SELECT employee_id, work_date, 2, out_ts, we_ts, early_min FROM d WHERE early_min > 0
)
SELECT employee_id, work_date, kind, from_ts, to_ts, CAST(amount AS INTEGER) AS amount, true AS deduct, 1 AS status FROM ev

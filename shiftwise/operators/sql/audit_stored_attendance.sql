stored AS (
  SELECT employee_id, work_date, period, side, ts, fixed
  FROM (SELECT DISTINCT ON (employee_id, work_date, period) * FROM attendance) a, LATERAL (VALUES
    ('in', in_ts, coalesce(manual_edit, 0) IN (1, 3)), ('out', out_ts, coalesce(manual_edit, 0) IN (2, 3))) t(side, ts, fixed)
  WHERE ts IS NOT NULL
),
n AS (
  SELECT s.*, b.ts AS before, a.ts AS after
  FROM stored s ASOF LEFT JOIN clean_punches b ON b.employee_id = s.employee_id AND b.ts <= s.ts
  ASOF LEFT JOIN clean_punches a ON a.employee_id = s.employee_id AND a.ts >= s.ts
),
p AS (SELECT *, CASE WHEN before IS NULL OR epoch_us(after) - epoch_us(ts) < epoch_us(ts) - epoch_us(before) THEN after ELSE before END AS punch_ts FROM n)
SELECT employee_id, work_date, period, side, ts AS stored_ts, fixed AS hand_fixed, punch_ts,
       CAST(trunc((epoch_us(punch_ts) - epoch_us(ts)) / 1e6) AS BIGINT) AS off_s
FROM p

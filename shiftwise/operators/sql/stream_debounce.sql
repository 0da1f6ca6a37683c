-- Bursts: within an employee and direction, a new burst starts at a punch
-- more than 120 seconds after the previous one.
burst_feed AS (
  SELECT DISTINCT punch_id, upper(trim(employee_id)) AS employee_id, ts,
         coalesce(direction, 0) AS direction
  FROM punches WHERE employee_id IS NOT NULL AND ts IS NOT NULL
),
burst_gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 120 SECOND
                 THEN 1 ELSE 0 END AS starts
  FROM burst_feed WINDOW w AS (PARTITION BY employee_id, direction ORDER BY ts, punch_id)
),
burst_ids AS (
  SELECT *, sum(starts) OVER (PARTITION BY employee_id, direction ORDER BY ts, punch_id
                              ROWS UNBOUNDED PRECEDING) AS burst
  FROM burst_gaps
)
SELECT employee_id, CAST(direction AS INTEGER) AS direction, min(ts) AS first_ts,
       max(ts) AS last_ts, count(DISTINCT punch_id) AS punch_count
FROM burst_ids GROUP BY employee_id, direction, burst

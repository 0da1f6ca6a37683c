-- Hourly counts of distinct punches that reached the log within 14 days
-- after their clock time.
timely_punches AS (
  SELECT DISTINCT punch_id, device_id, ts FROM punches
  WHERE ts IS NOT NULL AND received_at >= ts AND received_at <= ts + INTERVAL 14 DAY
)
SELECT device_id, date_trunc('hour', ts) AS hour, count(*) AS punches
FROM timely_punches GROUP BY 1, 2

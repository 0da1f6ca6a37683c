f AS (SELECT f.*, e.site_code FROM filo f JOIN employees e USING (employee_id)
      WHERE in_ts IS NOT NULL AND out_ts IS NOT NULL),
s AS (
  SELECT f.site_code, f.employee_id, sl AS slot_start
  FROM f, LATERAL (SELECT unnest(generate_series(
      time_bucket(INTERVAL 15 MINUTE, f.in_ts - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE,
      f.out_ts - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS sl)
)
SELECT site_code, slot_start, count(DISTINCT employee_id) AS present FROM s GROUP BY 1, 2

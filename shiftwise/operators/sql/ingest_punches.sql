-- Good punches, one row per punch id: a badge that is on the roster once
-- trimmed and upper-cased, a clock value from 2020 on and not after arrival.
ingest_staff AS (SELECT DISTINCT employee_id FROM employees),
ingest_raw AS (
  SELECT DISTINCT punch_id, upper(trim(employee_id)) AS employee_id, ts, direction, device_id,
         source, received_at
  FROM punches
)
SELECT r.punch_id, r.employee_id, r.ts, r.direction, r.device_id, r.source, r.received_at,
       CAST(r.ts AS DATE) AS work_date
FROM ingest_raw r JOIN ingest_staff s ON s.employee_id = r.employee_id
WHERE r.ts IS NOT NULL AND r.ts >= TIMESTAMP '2020-01-01' AND r.ts <= r.received_at

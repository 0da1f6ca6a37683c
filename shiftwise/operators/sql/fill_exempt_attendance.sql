lv AS (SELECT employee_id, work_date, sum(coalesce(hours, 0)) AS total,
              sum(CASE WHEN leave_part IN (1, 4) THEN coalesce(hours, 0) ELSE 0 END) AS sh,
              sum(CASE WHEN leave_part IN (2, 5) THEN coalesce(hours, 0) ELSE 0 END) AS eh
       FROM (SELECT DISTINCT * FROM leave_records) GROUP BY 1, 2),
x AS (
  SELECT f.employee_id, f.work_date, f.in_ts, f.out_ts,
         CAST(f.work_date AS TIMESTAMP) + a.ws * INTERVAL 1 MINUTE AS ws_ts,
         CAST(f.work_date AS TIMESTAMP) + a.we * INTERVAL 1 MINUTE AS we_ts,
         coalesce(lv.total, 0) AS total, coalesce(lv.sh, 0) AS sh, coalesce(lv.eh, 0) AS eh
  FROM filo f JOIN shift_axis a ON a.shift_id = f.shift_id
  JOIN day_types d ON d.employee_id = f.employee_id AND d.work_date = f.work_date AND d.day_type = 0
  JOIN (SELECT employee_id FROM org_flags JOIN employees USING (employee_id)
        WHERE exempt AND hire_date <= DATE '2025-04-29'
          AND (terminate_date IS NULL OR terminate_date > DATE '2025-03-01')) e ON e.employee_id = f.employee_id
  LEFT JOIN lv ON lv.employee_id = f.employee_id AND lv.work_date = f.work_date
)
SELECT employee_id, work_date,
       CASE WHEN total < 8 THEN
              CASE WHEN in_ts IS NULL OR in_ts > ws_ts THEN ws_ts + CAST(sh * 3600 AS BIGINT) * INTERVAL 1 SECOND ELSE in_ts END
            ELSE CASE WHEN in_ts = ws_ts OR in_ts = we_ts THEN NULL ELSE in_ts END END AS in_ts,
       CASE WHEN total < 8 THEN
              CASE WHEN out_ts IS NULL OR out_ts < we_ts THEN we_ts - CAST(eh * 3600 AS BIGINT) * INTERVAL 1 SECOND ELSE out_ts END
            ELSE CASE WHEN out_ts = ws_ts OR out_ts = we_ts THEN NULL ELSE out_ts END END AS out_ts
FROM x

rows AS (
  SELECT a.employee_id, a.work_date, a.period, r.shift_id,
         date_diff('minute', CAST(a.work_date AS TIMESTAMP), a.in_ts) AS i, date_diff('minute', CAST(a.work_date AS TIMESTAMP), a.out_ts) AS o
  FROM (SELECT DISTINCT ON (employee_id, work_date, period) * FROM attendance) a JOIN roster1 r USING (employee_id, work_date)
  WHERE a.in_ts IS NOT NULL OR a.out_ts IS NOT NULL
),
edges AS (
  SELECT r.*, s.ws, s.we, s.bs, s.be, s.break_start_min IS NOT NULL AND s.break_end_min IS NOT NULL AND s.bs BETWEEN s.ws AND s.be AND s.be <= s.we AS split,
         min(i) OVER (PARTITION BY employee_id, work_date) AS first_in, max(o) OVER (PARTITION BY employee_id, work_date) AS last_out
  FROM rows r LEFT JOIN shift_axis s USING (shift_id)
),
absence AS (
  SELECT employee_id, work_date, max(leave_part) AS part, sum(coalesce(hours, 0)) AS hours
  FROM (SELECT DISTINCT * FROM leave_records) WHERE category = 1 AND upper(trim(leave_code)) NOT IN ('FWC', 'BZ') GROUP BY 1, 2
)
SELECT e.employee_id, e.work_date, e.period, e.shift_id, d.day_type, CAST(i AS INTEGER) AS in_min, CAST(o AS INTEGER) AS out_min,
       CAST(CASE WHEN split AND period = 1 AND i > first_in THEN be ELSE ws END AS INTEGER) AS start_min,
       CAST(CASE WHEN split AND period = 0 AND i = first_in AND o < last_out THEN bs ELSE we END AS INTEGER) AS end_min,
       coalesce(l.part, 0) AS leave_part, coalesce(l.hours, 0) AS leave_hours,
       coalesce(e.work_date BETWEEN m.window_start AND m.window_end, false) AS maternity
FROM edges e LEFT JOIN day_types d USING (employee_id, work_date) LEFT JOIN absence l USING (employee_id, work_date)
LEFT JOIN maternity_w m USING (employee_id)

-- Shared base relations of the attendance queries, stated in plain SQL
-- (DuckDB dialect) over views named after the tables.  The run window is
-- 2025-03-01 to 2025-04-29.
window_days AS (
  SELECT CAST(d AS DATE) AS work_date
  FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-30', INTERVAL 1 DAY) t(d)
),
emp_days AS (
  SELECT e.*, w.work_date FROM employees e JOIN window_days w ON w.work_date >= e.hire_date
),
status_day AS (
  SELECT employee_id, work_date, status_id, suspends_tracking FROM (
    SELECT s.employee_id, w.work_date, s.status_id, s.suspends_tracking,
           row_number() OVER (PARTITION BY s.employee_id, w.work_date
                              ORDER BY s.valid_from DESC, s.status_id DESC) AS rn
    FROM status_history s JOIN window_days w
      ON s.valid_from <= w.work_date AND (s.valid_to IS NULL OR s.valid_to >= w.work_date)
  ) WHERE rn = 1
),
org_flags AS (
  SELECT e.employee_id,
         coalesce(e.punch_exempt, dv.punch_exempt, false) AS exempt,
         coalesce(sc.guard_24h, dp.guard_24h, false) AS guard_24h,
         coalesce(sc.double_shift, dp.double_shift, dv.double_shift, false) AS double_shift
  FROM employees e
  LEFT JOIN org_units dv ON dv.unit_id = e.division_id
  LEFT JOIN org_units dp ON dp.unit_id = e.department_id
  LEFT JOIN org_units sc ON sc.unit_id = e.section_id
),
clean_punches AS (
  SELECT employee_id, ts, 0 AS direction, min(device_id) AS device_id,
         false AS forced, true AS in_eligible, true AS out_eligible
  FROM (
    SELECT upper(trim(p.employee_id)) AS employee_id,
           date_trunc('second', p.ts + INTERVAL 500 MILLISECOND) AS ts, p.device_id
    FROM punches p LEFT JOIN devices d ON d.device_id = p.device_id
    WHERE p.ts IS NOT NULL AND NOT coalesce(d.is_meal, false)
      AND upper(trim(p.employee_id)) IN (SELECT employee_id FROM employees)
  ) GROUP BY employee_id, ts
),
debounced AS (
  SELECT employee_id, ts, direction FROM (
    SELECT *, lag(ts) OVER (PARTITION BY employee_id, direction ORDER BY ts) AS prev
    FROM clean_punches
  ) WHERE prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 120000000
),
norm_shifts AS (
  SELECT shift_code, is_office, ws, we, bs, be,
         CAST(CASE WHEN paid * 60 > 120 THEN trunc(paid * 60)
                   WHEN we - ws - (be - bs) > 0 THEN we - ws - (be - bs)
                   ELSE 480 END AS INTEGER) AS std_min,
         we > 1440 AS is_night
  FROM (
    SELECT shift_code, is_office, ws, we, paid,
           CASE WHEN b1 IS NULL OR b1 < ws OR b1 > we THEN we ELSE b1 END AS bs,
           CASE WHEN b2 IS NULL OR b2 < ws OR b2 > we THEN we ELSE b2 END AS be
    FROM (
      SELECT shift_code, is_office, ws, we, paid,
             CASE WHEN rb1 < ws THEN rb1 + 1440 ELSE rb1 END AS b1,
             CASE WHEN rb2 < ws THEN rb2 + 1440 ELSE rb2 END AS b2
      FROM (
        SELECT upper(trim(shift_code)) AS shift_code, is_office, max(start_min) AS ws,
               CASE WHEN max(end_min) <= max(start_min) THEN max(end_min) + 1440
                    ELSE max(end_min) END AS we,
               max(break_start_min) AS rb1, max(break_end_min) AS rb2, max(paid_hours) AS paid
        FROM shifts
        WHERE recognisable AND NOT audit_only AND shift_id > 1 AND weekday > 0
          AND start_min // 60 <> end_min // 60
        GROUP BY 1, 2
      )
    )
  )
),
shift_axis AS (
  SELECT shift_id, upper(trim(shift_code)) AS shift_code, start_min AS ws,
         CASE WHEN end_min <= start_min THEN end_min + 1440 ELSE end_min END AS we,
         coalesce(CASE WHEN break_start_min <= start_min THEN break_start_min + 1440
                       ELSE break_start_min END,
                  CASE WHEN end_min <= start_min THEN end_min + 1440 ELSE end_min END) AS bs,
         coalesce(CASE WHEN break_end_min <= start_min THEN break_end_min + 1440
                       ELSE break_end_min END,
                  CASE WHEN end_min <= start_min THEN end_min + 1440 ELSE end_min END) AS be,
         break_start_min, break_end_min, start_min, end_min, band_adjust_min
  FROM shifts
),
roster1 AS (
  SELECT DISTINCT ON (employee_id, work_date) * FROM rosters
),
pinned AS (
  SELECT r.employee_id, r.work_date, r.shift_id, upper(trim(s.shift_code)) AS shift_code,
         r.date_status, r.date_status = 3 AS frozen
  FROM roster1 r JOIN shifts s ON s.shift_id = r.shift_id
  WHERE r.approved
    AND r.employee_id NOT IN (SELECT employee_id FROM org_flags WHERE double_shift)
    AND NOT EXISTS (SELECT 1 FROM leave_records l WHERE l.employee_id = r.employee_id
                    AND l.work_date = r.work_date AND l.leave_part = 3)
),
known AS (
  SELECT p.*, a.ws, a.we, a.bs, a.be,
         CAST(p.work_date AS TIMESTAMP) + a.ws * INTERVAL 1 MINUTE AS ws_ts,
         CAST(p.work_date AS TIMESTAMP) + a.we * INTERVAL 1 MINUTE AS we_ts
  FROM pinned p JOIN shift_axis a ON a.shift_id = p.shift_id
),
filo_in AS (
  SELECT k.*, (SELECT min(c.ts) FROM clean_punches c WHERE c.employee_id = k.employee_id
               AND c.ts BETWEEN k.ws_ts - INTERVAL 6 HOUR AND k.we_ts) AS in_ts
  FROM known k
),
filo AS (
  SELECT f.employee_id, f.work_date, f.shift_id, 0 AS period, f.in_ts,
         CASE WHEN f.in_ts IS NULL THEN
                (SELECT max(c.ts) FROM clean_punches c WHERE c.employee_id = f.employee_id
                 AND c.ts BETWEEN f.ws_ts AND f.we_ts + INTERVAL 6 HOUR)
              ELSE
                (SELECT max(c.ts) FROM clean_punches c WHERE c.employee_id = f.employee_id
                 AND c.ts > f.in_ts AND c.ts <= f.we_ts + INTERVAL 6 HOUR
                 AND date_diff('minute', f.in_ts, c.ts) >= 60)
         END AS out_ts
  FROM filo_in f
),
filo_min AS (
  SELECT f.*, a.ws, a.we, a.bs, a.be, a.break_start_min, a.break_end_min, a.start_min,
         a.end_min, a.band_adjust_min,
         CAST(date_diff('minute', CAST(f.work_date AS TIMESTAMP), f.in_ts) AS INTEGER) AS in_min,
         CAST(date_diff('minute', CAST(f.work_date AS TIMESTAMP), f.out_ts)
              + CASE WHEN second(f.out_ts) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS out_min
  FROM filo f JOIN shift_axis a ON a.shift_id = f.shift_id
),
worked AS (
  SELECT employee_id, work_date, shift_id, ws, we,
         CASE WHEN in_min IS NULL OR out_min IS NULL THEN NULL
              ELSE o - i - CASE WHEN i < bs AND o > be THEN be - bs ELSE 0 END END AS worked,
         CASE WHEN we - ws - (be - bs) > 0 THEN we - ws - (be - bs) ELSE 480 END AS std
  FROM (
    SELECT *, CASE WHEN i0 >= bs AND i0 <= be THEN be ELSE i0 END AS i,
              CASE WHEN o0 >= bs AND o0 < be THEN bs ELSE o0 END AS o
    FROM (SELECT *, least(greatest(in_min, ws), we) AS i0, least(greatest(out_min, ws), we) AS o0
          FROM filo_min)
  )
),
published AS (
  SELECT w.employee_id, w.work_date,
         CASE WHEN w.worked > 0 THEN floor(w.worked / 30) * 0.5 END AS worked_hours,
         w.we > 1440 AS is_night, (w.we - w.ws) > 810 AS is_free
  FROM worked w
  WHERE NOT EXISTS (SELECT 1 FROM locks l WHERE l.employee_id = w.employee_id
                    AND l.work_date = w.work_date)
),
day_types AS (
  SELECT ed.employee_id, ed.work_date,
         CAST(CASE WHEN dt0 = 1 AND hol IS NOT NULL THEN hol ELSE dt0 END AS INTEGER) AS day_type
  FROM (
    SELECT ed.*, coalesce(ap.approved_type, h.hol,
                  CASE WHEN (dayofweek(ed.work_date) = 0 AND ed.sunday_off)
                         OR (dayofweek(ed.work_date) = 6 AND ed.saturday_off) THEN 1 END, 0) AS dt0,
           h.hol
    FROM emp_days ed
    LEFT JOIN (SELECT employee_id, work_date, max(day_type) AS approved_type FROM rosters
               WHERE day_type_approved AND day_type IS NOT NULL GROUP BY 1, 2) ap
      ON ap.employee_id = ed.employee_id AND ap.work_date = ed.work_date
    LEFT JOIN (
      SELECT ed2.employee_id, ed2.work_date, max(hd.day_type) AS hol
      FROM emp_days ed2 JOIN holidays hd ON hd.holiday_date = ed2.work_date
        AND (hd.employee_type_id = -1 OR hd.employee_type_id = ed2.employee_type_id)
      WHERE NOT EXISTS (SELECT 1 FROM status_day sd WHERE sd.employee_id = ed2.employee_id
                        AND sd.work_date = ed2.work_date AND sd.suspends_tracking)
      GROUP BY 1, 2
    ) h ON h.employee_id = ed.employee_id AND h.work_date = ed.work_date
  ) ed
),
grace AS (
  SELECT e.employee_id,
         CAST(coalesce(pos.late_grace_min, sec.late_grace_min, dep.late_grace_min,
                       div.late_grace_min) AS INTEGER) AS detector_late_grace,
         CAST(coalesce(pos.early_grace_min, sec.early_grace_min, dep.early_grace_min,
                       div.early_grace_min) AS INTEGER) AS detector_early_grace,
         CAST(coalesce(pos.late_grace_min, grp.late_grace_min, sec.late_grace_min,
                       dep.late_grace_min, div.late_grace_min, typ.late_grace_min)
              AS INTEGER) AS calculator_grace
  FROM employees e
  LEFT JOIN org_units pos ON pos.unit_id = e.position_id
  LEFT JOIN org_units grp ON grp.unit_id = e.group_id
  LEFT JOIN org_units sec ON sec.unit_id = e.section_id
  LEFT JOIN org_units dep ON dep.unit_id = e.department_id
  LEFT JOIN org_units div ON div.unit_id = e.division_id
  LEFT JOIN org_units typ ON typ.unit_id = e.employee_type_id
),
late_detail AS (
  SELECT f.employee_id, f.work_date, f.in_ts, f.out_ts,
         CAST(f.work_date AS TIMESTAMP) + f.ws * INTERVAL 1 MINUTE AS ws_ts,
         CAST(f.work_date AS TIMESTAMP) + f.we * INTERVAL 1 MINUTE AS we_ts,
         CAST(CASE WHEN coalesce(ceil(greatest(coalesce(late_s, 0), 0) / 60.0), 0)
                        <= coalesce(g.calculator_grace, 0) THEN 0
                   ELSE ceil(greatest(late_s, 0) / 60.0) END AS INTEGER) AS late_min,
         CAST(CASE WHEN coalesce(ceil(greatest(coalesce(early_s, 0), 0) / 60.0), 0)
                        <= coalesce(g.calculator_grace, 0) THEN 0
                   ELSE ceil(greatest(early_s, 0) / 60.0) END AS INTEGER) AS early_min
  FROM (
    SELECT fm.*,
           date_diff('second', CAST(fm.work_date AS TIMESTAMP), fm.in_ts) - fm.ws * 60 AS late_s,
           fm.we * 60 - date_diff('second', CAST(fm.work_date AS TIMESTAMP), fm.out_ts) AS early_s
    FROM filo_min fm
    JOIN day_types d ON d.employee_id = fm.employee_id AND d.work_date = fm.work_date
    WHERE d.day_type = 0
      AND NOT EXISTS (SELECT 1 FROM leave_records l WHERE l.employee_id = fm.employee_id
                      AND l.work_date = fm.work_date)
  ) f
  LEFT JOIN grace g ON g.employee_id = f.employee_id
),
eligible AS (
  SELECT e.employee_id,
         NOT (coalesce(pos.overtime_enabled, true) = false
              OR coalesce(dep.overtime_enabled, true) = false) AS eligible
  FROM employees e
  LEFT JOIN org_units pos ON pos.unit_id = e.position_id
  LEFT JOIN org_units dep ON dep.unit_id = e.department_id
),
segments AS (
  SELECT employee_id, work_date, day_type, category, CAST(from_min AS INTEGER) AS from_min,
         CAST(to_min AS INTEGER) AS to_min, shift_id
  FROM (
    SELECT f.employee_id, f.work_date, d.day_type, f.shift_id, 1 AS category,
           f.in_min AS from_min, least(f.ws, f.out_min) AS to_min,
           d.day_type = 0 AND least(f.ws, f.out_min) - f.in_min >= 30 AND f.in_min <= f.bs AS ok
    FROM filo_min f JOIN day_types d USING (employee_id, work_date)
    WHERE f.in_ts IS NOT NULL AND f.out_ts IS NOT NULL
      AND f.employee_id IN (SELECT employee_id FROM eligible WHERE eligible)
    UNION ALL
    SELECT f.employee_id, f.work_date, d.day_type, f.shift_id, 2,
           greatest(f.in_min, f.we), f.out_min,
           d.day_type = 0 AND f.out_min - greatest(f.in_min, f.we) >= 20
    FROM filo_min f JOIN day_types d USING (employee_id, work_date)
    WHERE f.in_ts IS NOT NULL AND f.out_ts IS NOT NULL
      AND f.employee_id IN (SELECT employee_id FROM eligible WHERE eligible)
    UNION ALL
    SELECT f.employee_id, f.work_date, d.day_type, f.shift_id, 3,
           greatest(f.in_min, f.ws), least(f.out_min, f.we),
           d.day_type IN (1, 2) AND f.out_min - f.in_min >= 30
    FROM filo_min f JOIN day_types d USING (employee_id, work_date)
    WHERE f.in_ts IS NOT NULL AND f.out_ts IS NOT NULL
      AND f.employee_id IN (SELECT employee_id FROM eligible WHERE eligible)
  ) WHERE ok
),
pieces AS (
  SELECT employee_id, work_date, category, kind, range_no, CAST(lo AS INTEGER) AS from_min,
         CAST(hi AS INTEGER) AS to_min,
         CAST(floor((hi - lo - CASE WHEN bbs > lo AND bbe < hi THEN bbe - bbs ELSE 0 END) / 30)
              * 30 / 60.0 AS DOUBLE) AS hours
  FROM (
    SELECT s.*, b.kind, b.range_no, sa.break_start_min AS bbs, sa.break_end_min AS bbe,
           greatest(s.from_min, b.from_min + coalesce(sa.band_adjust_min, 0)) AS lo,
           least(s.to_min, b.to_min + coalesce(sa.band_adjust_min, 0)) AS hi
    FROM segments s JOIN overtime_bands b ON b.day_type = s.day_type
    LEFT JOIN shift_axis sa ON sa.shift_id = s.shift_id
  ) WHERE hi > lo
    AND floor((hi - lo - CASE WHEN bbs > lo AND bbe < hi THEN bbe - bbs ELSE 0 END) / 30)
        * 30 / 60.0 >= 0.2
),
maternity AS (
  SELECT m.employee_id, m.status_id, m.valid_from AS window_start,
         CASE WHEN nx.next_from IS NOT NULL
                   AND nx.next_from - 1 < coalesce(m.valid_to, CAST(m.valid_from + INTERVAL 12 MONTH AS DATE))
              THEN CAST(nx.next_from - 1 AS DATE)
              ELSE coalesce(m.valid_to, CAST(m.valid_from + INTERVAL 12 MONTH AS DATE)) END AS window_end
  FROM (
    SELECT * FROM (
      SELECT s.*, row_number() OVER (PARTITION BY employee_id
                                     ORDER BY valid_from DESC, status_id DESC) AS rn
      FROM status_history s WHERE status_id IN (10, 11)
    ) WHERE rn = 1
  ) m
  LEFT JOIN LATERAL (
    SELECT min(s2.valid_from) AS next_from FROM status_history s2
    WHERE s2.employee_id = m.employee_id AND s2.valid_from > m.valid_from
  ) nx ON true
),
maternity_w AS (
  SELECT * FROM maternity WHERE window_end >= DATE '2025-03-01'
),
mc_days AS (SELECT DISTINCT employee_id, CAST(ts AS DATE) AS work_date FROM clean_punches),
mc_cand AS (
  SELECT d.employee_id, d.work_date, s.shift_code, s.is_office, s.ws, s.we,
         s.ws - 300 AS lo, CASE WHEN s.is_night THEN least(s.ws + 1080, s.ws + 840) ELSE s.ws + 1080 END AS hi
  FROM mc_days d, norm_shifts s
),
mc_pm AS (
  SELECT c.*, p.ts, CAST(date_diff('minute', CAST(c.work_date AS TIMESTAMP), p.ts) AS INTEGER) AS m
  FROM mc_cand c JOIN debounced p ON p.employee_id = c.employee_id
   AND p.ts >= CAST(c.work_date AS TIMESTAMP) - INTERVAL 2 DAY
   AND p.ts < CAST(c.work_date AS TIMESTAMP) + INTERVAL 3 DAY
),
mc_ins AS (
  SELECT c.employee_id, c.work_date, c.shift_code, c.is_office, c.we, c.lo, c.hi,
         coalesce((SELECT min(ts) FROM mc_pm pm WHERE pm.employee_id = c.employee_id AND pm.work_date = c.work_date
                   AND pm.shift_code = c.shift_code AND pm.is_office = c.is_office AND abs(pm.m - c.ws) <= 60),
                  (SELECT min(ts) FROM mc_pm pm WHERE pm.employee_id = c.employee_id AND pm.work_date = c.work_date
                   AND pm.shift_code = c.shift_code AND pm.is_office = c.is_office AND abs(pm.m - c.ws) <= 330
                   AND pm.m BETWEEN c.lo AND c.hi)) AS in_ts
  FROM mc_cand c
),
mc_outs AS (
  SELECT i.*,
    (SELECT max(ts) FROM mc_pm pm WHERE pm.employee_id = i.employee_id AND pm.work_date = i.work_date
     AND pm.shift_code = i.shift_code AND pm.is_office = i.is_office AND abs(pm.m - i.we) <= 60) AS o1,
    (SELECT max(ts) FROM mc_pm pm WHERE pm.employee_id = i.employee_id AND pm.work_date = i.work_date
     AND pm.shift_code = i.shift_code AND pm.is_office = i.is_office AND pm.m BETWEEN i.we - 60 AND i.we + 120) AS o1x,
    (SELECT max(ts) FROM mc_pm pm WHERE pm.employee_id = i.employee_id AND pm.work_date = i.work_date
     AND pm.shift_code = i.shift_code AND pm.is_office = i.is_office AND abs(pm.m - i.we) <= 320
     AND pm.m BETWEEN i.lo AND i.hi AND date_diff('minute', i.in_ts, pm.ts) >= 20) AS o2
  FROM mc_ins i
),
match_candidates AS (
SELECT employee_id, work_date, shift_code, is_office, in_ts,
       coalesce(CASE WHEN date_diff('minute', CAST(work_date AS TIMESTAMP), o1) < we THEN o1x ELSE o1 END, o2) AS out_ts
FROM mc_outs
),

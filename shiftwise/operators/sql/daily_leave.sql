lv AS (SELECT employee_id, work_date, upper(trim(leave_code)) AS code, leave_part,
              coalesce(hours, 0) AS hours, category, paid_rate
       FROM (SELECT DISTINCT * FROM leave_records))
SELECT employee_id, work_date, bool_or(leave_part = 3) AS full_day, max(leave_part) AS max_part,
       CAST(coalesce(sum(CASE WHEN code NOT IN ('FWC', 'BZ') AND category = 1 THEN hours END), 0) AS DOUBLE) AS absence_hours,
       CAST(coalesce(sum(CASE WHEN code NOT IN ('FWC', 'BZ') THEN hours * paid_rate END), 0) AS DOUBLE) AS paid_hours,
       CAST(coalesce(sum(CASE WHEN code <> 'FWC' AND leave_part IN (1, 4) THEN hours END), 0) AS DOUBLE) AS start_hours,
       CAST(coalesce(sum(CASE WHEN code <> 'FWC' AND leave_part IN (2, 5) THEN hours END), 0) AS DOUBLE) AS end_hours
FROM lv GROUP BY employee_id, work_date

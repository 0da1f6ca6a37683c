dt_nt AS (
  SELECT ed.employee_id, ed.work_date,
         CASE WHEN dt0 = 1 AND hol IS NOT NULL THEN hol ELSE dt0 END AS day_type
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
      GROUP BY 1, 2
    ) h ON h.employee_id = ed.employee_id AND h.work_date = ed.work_date
  ) ed
)
SELECT s.employee_id, s.work_date, s.status_id, 3 AS leave_part, CAST(8.0 AS DOUBLE) AS hours
FROM status_day s JOIN dt_nt d USING (employee_id, work_date)
WHERE s.suspends_tracking AND d.day_type = 0
  AND EXISTS (SELECT 1 FROM rosters r WHERE r.employee_id = s.employee_id AND r.work_date = s.work_date)
  AND NOT EXISTS (SELECT 1 FROM leave_records l WHERE l.employee_id = s.employee_id
                  AND l.work_date = s.work_date AND NOT l.is_generated)

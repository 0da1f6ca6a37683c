lf AS (SELECT employee_id, work_date, bool_or(leave_part = 3) AS full_leave FROM leave_records GROUP BY 1, 2)
SELECT f.employee_id, f.work_date,
       CASE WHEN d.day_type = 0 AND coalesce(lf.full_leave, false) THEN NULL ELSE f.in_ts END AS in_ts,
       CASE WHEN d.day_type = 0 AND coalesce(lf.full_leave, false) THEN NULL ELSE f.out_ts END AS out_ts,
       lf.employee_id IS NOT NULL AS leave_kept
FROM filo f
LEFT JOIN day_types d USING (employee_id, work_date)
LEFT JOIN lf USING (employee_id, work_date)

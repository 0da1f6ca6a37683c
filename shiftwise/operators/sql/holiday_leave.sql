cand AS (
  SELECT ed.employee_id, ed.work_date, upper(trim(h.leave_code)) AS leave_code, h.leave_part,
         row_number() OVER (PARTITION BY ed.employee_id, ed.work_date
                            ORDER BY (h.employee_type_id <> -1) DESC) AS rn
  FROM emp_days ed JOIN holidays h ON h.holiday_date = ed.work_date
   AND (h.employee_type_id = -1 OR h.employee_type_id = ed.employee_type_id)
  WHERE h.leave_code IS NOT NULL
    AND (ed.terminate_date IS NULL OR ed.work_date < ed.terminate_date)
)
SELECT employee_id, work_date, leave_code, leave_part,
       CAST(CASE WHEN leave_part IN (1, 2) THEN 4 WHEN leave_part IN (4, 5) THEN 2 ELSE 8 END AS DOUBLE) AS hours
FROM cand c WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM rosters r WHERE r.employee_id = c.employee_id AND r.work_date = c.work_date
                  AND r.day_type_approved)
  AND NOT EXISTS (SELECT 1 FROM leave_records l WHERE l.employee_id = c.employee_id
                  AND l.work_date = c.work_date)

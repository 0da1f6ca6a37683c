f AS (SELECT * FROM filo x WHERE NOT EXISTS (SELECT 1 FROM locks l WHERE l.employee_id = x.employee_id
                                             AND l.work_date = x.work_date))
SELECT employee_id, work_date, shift_id,
       CASE WHEN in_ts IS NULL AND out_ts IS NULL THEN 'both' WHEN in_ts IS NULL THEN 'in' ELSE 'out' END AS missing
FROM f WHERE in_ts IS NULL OR out_ts IS NULL

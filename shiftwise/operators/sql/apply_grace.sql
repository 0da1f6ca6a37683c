g AS (
  SELECT f.*, coalesce(gr.detector_late_grace, 0) AS gl, coalesce(gr.detector_early_grace, 0) AS ge
  FROM filo_min f LEFT JOIN grace gr USING (employee_id)
),
r AS (
  SELECT g.*, CASE WHEN in_min + gl > be AND in_min > be THEN be ELSE ws END AS ri,
              CASE WHEN out_min + ge <= be THEN bs ELSE we END AS ro
  FROM g
)
SELECT employee_id, work_date,
       CAST(CASE WHEN in_min > ri AND in_min <= ri + gl THEN ri ELSE in_min END AS INTEGER) AS in_min,
       CAST(CASE WHEN out_min >= ro - ge AND out_min < ro THEN ro ELSE out_min END AS INTEGER) AS out_min
FROM r

p AS (SELECT DISTINCT ON (punch_id) * FROM punches)
SELECT device_id, date_trunc('hour', ts) AS hour, count(*) AS punches,
       count(DISTINCT CASE WHEN upper(trim(employee_id)) <> '' THEN upper(trim(employee_id)) END) AS employees
FROM p GROUP BY 1, 2

lv AS (SELECT employee_id, work_date, upper(trim(leave_code)) AS leave_code, coalesce(hours, 0) AS hours
       FROM (SELECT DISTINCT * FROM leave_records))
SELECT leave_code, CAST(date_trunc('month', work_date) AS DATE) AS month, CAST(sum(hours) AS DOUBLE) AS hours,
       count(DISTINCT employee_id) AS employees, count(DISTINCT (employee_id, work_date)) AS days
FROM lv GROUP BY 1, 2

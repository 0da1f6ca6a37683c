lk AS (SELECT employee_id, min(work_date) AS first_date, max(work_date) AS last_date FROM locks
       WHERE work_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-29' GROUP BY 1)
SELECT lk.employee_id, e.full_name, lk.first_date, lk.last_date,
       'Từ :' || strftime(lk.first_date, '%d/%m/%Y') || ' đến ' || strftime(lk.last_date, '%d/%m/%Y') AS message
FROM lk JOIN employees e ON e.employee_id = lk.employee_id

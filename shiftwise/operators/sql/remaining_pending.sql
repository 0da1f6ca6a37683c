processed AS (SELECT DISTINCT employee_id FROM pending
              WHERE work_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-29'
                AND employee_id IN (SELECT employee_id FROM employees))
SELECT employee_id, work_date, queued_at, reason FROM pending p
WHERE NOT (p.employee_id IN (SELECT employee_id FROM processed)
           AND p.work_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-29')

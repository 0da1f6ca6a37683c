scoped AS (SELECT employee_id FROM employees
           WHERE hire_date <= DATE '2025-04-29'
             AND (terminate_date IS NULL OR terminate_date > DATE '2025-03-01'))
SELECT s.employee_id, f.exempt AS punch_exempt, f.guard_24h, f.double_shift
FROM scoped s JOIN org_flags f USING (employee_id)

result AS (SELECT * FROM eligible)
SELECT employee_id, eligible FROM result

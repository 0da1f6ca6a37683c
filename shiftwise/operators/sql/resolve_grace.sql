result AS (SELECT * FROM grace)
SELECT employee_id, detector_late_grace, detector_early_grace, calculator_grace FROM result

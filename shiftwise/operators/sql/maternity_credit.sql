d AS (SELECT w.* FROM worked w JOIN maternity_w m ON m.employee_id = w.employee_id
      AND w.work_date BETWEEN m.window_start AND m.window_end)
SELECT employee_id, work_date, CAST(worked AS INTEGER) AS worked,
       CAST(CASE WHEN worked IS NULL THEN NULL
                 WHEN worked >= 400 AND std > worked THEN worked + least(60, std - worked)
                 ELSE worked END AS INTEGER) AS credited
FROM d

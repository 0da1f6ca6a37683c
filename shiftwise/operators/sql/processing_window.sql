q AS (SELECT min(work_date) AS s, max(work_date) AS e FROM pending),
b AS (SELECT s, CASE WHEN e - s > 45 THEN NULL ELSE e END AS e FROM q)
SELECT CAST(coalesce(s, DATE '2025-04-01') AS DATE) AS window_start,
       CAST(coalesce(e, DATE '2025-04-30') AS DATE) AS window_end FROM b

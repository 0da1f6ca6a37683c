fixed AS (
  SELECT employee_id, work_date, bool_or(coalesce(manual_edit, 0) = 3) AS both, min(in_ts) AS i3, max(out_ts) AS o3,
         min(in_ts) FILTER (manual_edit = 1) AS i1, max(out_ts) FILTER (manual_edit = 2) AS o2
  FROM attendance GROUP BY 1, 2
),
d AS (
  SELECT f.employee_id, f.work_date, f.in_ts, f.out_ts, k.ws_ts, k.we_ts,
         coalesce(x.both, false) OR x.i1 IS NOT NULL AS in_fixed, coalesce(x.both, false) OR x.o2 IS NOT NULL AS out_fixed,
         CASE WHEN x.both THEN x.i3 ELSE x.i1 END AS fi, CASE WHEN x.both THEN x.o3 ELSE x.o2 END AS fo
  FROM filo f JOIN known k USING (employee_id, work_date) LEFT JOIN fixed x USING (employee_id, work_date)
)
SELECT employee_id, work_date,
       CASE WHEN in_fixed THEN fi
            WHEN out_fixed THEN (SELECT min(ts) FROM clean_punches c WHERE c.employee_id = d.employee_id
                                 AND c.ts BETWEEN d.ws_ts - INTERVAL 6 HOUR AND d.we_ts AND c.ts < d.fo)
            ELSE in_ts END AS in_ts,
       CASE WHEN out_fixed THEN fo
            WHEN in_fixed THEN (SELECT max(ts) FROM clean_punches c WHERE c.employee_id = d.employee_id
                                AND c.ts <= d.we_ts + INTERVAL 6 HOUR AND date_diff('minute', d.fi, c.ts) >= 60)
            ELSE out_ts END AS out_ts,
       in_fixed, out_fixed
FROM d

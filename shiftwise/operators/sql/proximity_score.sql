m AS (
  SELECT employee_id, work_date, shift_code, is_office,
         CAST(coalesce(ws - date_diff('minute', CAST(work_date AS TIMESTAMP), in_ts), 480) AS INTEGER) AS a,
         CAST(coalesce(date_diff('minute', CAST(work_date AS TIMESTAMP), out_ts) - we, 480) AS INTEGER) AS b
  FROM (SELECT x.*, s.ws, s.we FROM match_candidates x JOIN norm_shifts s USING (shift_code, is_office))
)
SELECT employee_id, work_date, shift_code, is_office, a, b,
       CAST(trunc(trunc(CASE WHEN a > 0 THEN 591.0074141 - 91.18357565 * ln(a)
                             ELSE 500.1747978 * pow(1.05572192, a) END)
                  + CASE WHEN b > 0 THEN 400 - 70 * ln(b) ELSE 400 * pow(1.05572192, b) END) AS INTEGER) AS score
FROM m
